"""Clustering vectors around centroids, rescanning only those that may move.

While centroids shift a little, most vectors keep their nearest one. Each
vector has a gap: how much farther its second-nearest centroid is. A cluster
keeps its vectors' gaps in a heap and adds up how far centroids have drifted.
Only vectors whose gap the drift has used up are popped and compared with all
centroids again, so the result is that of comparing everything every time.

Components are whole numbers, so sums, means and distances are exact and do
not depend on how vectors are partitioned. Vectors lie in blocks; each block
has its own heaps, which are stored from round to round.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import ROW, numbered, shuffle_partitions, stored

CLUSTERS, ROUNDS, SIZE, SCALE = 40, 5, 64, 256
SEED = "2"
# A heap's entry is one number: the drift at which it expires in units of
# 1/65536, then the vector's place in its block.
PLACE_BITS, UNIT = 14, 1 << 16
LAST_EXPIRY = (1 << 62 - PLACE_BITS) - 1
# Below this size, sums of 64 products are exact in floating point.
EXACT = 1 << 22


@dataclass(frozen=True)
class Centroids:
    """Where the centroids are, and for each cluster by how much the gap
    between own and other centroids may have shrunk since the first round."""

    places: np.ndarray
    drift: np.ndarray


def whole_components(vector: Column, size: int = SIZE, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component; null unless the vector has
    ``size`` components, all of them finite numbers."""
    usable = (F.size(vector) == size) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid, exact at any size."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest < EXACT else object
    a, b = vectors.astype(kind), centroids.astype(kind)
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)[None, :]


def _vectors(points: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """The components as rows of numbers, and the points, in order of arrival."""
    points = points.sort_by(ROW).combine_chunks()
    values = points["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(points), -1), points


def _assigner(centroids: Centroids, schema: pa.Schema):
    """Function that gives a block's vectors their nearest centroids."""
    k = len(centroids.places)

    def assign(points: pa.Table, before: pa.Table) -> pa.Table:
        vectors, points = _vectors(points)
        if len(before):
            cluster = before["cluster"].combine_chunks().flatten().to_numpy().copy()
            heaps = [h.tolist() for h in before["heaps"].combine_chunks().flatten().to_numpy(zero_copy_only=False)]
            popped = []
            for heap, drift in zip(heaps, centroids.drift):
                # One unit more than the drift, for rounding.
                expired = int(drift * UNIT) + 2 << PLACE_BITS
                while heap and heap[0] < expired:
                    popped.append(heapq.heappop(heap) & (1 << PLACE_BITS) - 1)
            popped = np.array(sorted(popped), dtype=np.int64)
        else:
            cluster, heaps = np.full(len(vectors), -1, dtype=np.int32), [[] for _ in range(k)]
            popped = np.arange(len(vectors))
        change = np.zeros((k, vectors.shape[1] + 1), dtype=np.int64)
        if len(popped):
            far = distances(vectors[popped], centroids.places)
            nearest = far.argmin(axis=1)
            gap = np.full(len(popped), np.inf)
            if k > 1:
                two = np.sqrt(np.partition(far, 1, axis=1)[:, :2].astype(np.float64))
                gap = two[:, 1] - two[:, 0]
            expiry = np.minimum((gap + centroids.drift[nearest]) * UNIT, LAST_EXPIRY).astype(np.int64)
            for c, entry in zip(nearest.tolist(), (expiry << PLACE_BITS | popped).tolist()):
                heapq.heappush(heaps[c], entry)
            old = cluster[popped]
            moved = np.flatnonzero(old != nearest)
            counted = np.column_stack([vectors[popped[moved]], np.ones(len(moved), dtype=np.int64)])
            np.add.at(change, nearest[moved], counted)
            left = old[moved] >= 0
            np.subtract.at(change, old[moved][left], counted[left])
            cluster[popped] = nearest
        row = {"block": [points["block"][0].as_py()], "cluster": [cluster], "heaps": [heaps], "change": [change.ravel()]}
        return pa.table(row, schema=schema)

    return assign


def _reader(centroids: Centroids, schema: pa.Schema):
    """Function that lists a block's vectors with their clusters."""

    def read(points: pa.Table, state: pa.Table) -> pa.Table:
        vectors, points = _vectors(points)
        cluster = state["cluster"].combine_chunks().flatten().to_numpy()
        away = (vectors - centroids.places[cluster]).astype(np.int64 if np.abs(vectors).max() < EXACT else object)
        columns = [points[schema.names[0]], pa.array(cluster), pa.array((away * away).sum(axis=1).tolist(), pa.int64())]
        return pa.Table.from_arrays(columns, schema=schema)

    return read


def _moved(centroids: Centroids, totals: np.ndarray) -> Centroids:
    """Each centroid at the floor of its vectors' mean; empty clusters stay."""
    filled = totals[:, -1] > 0
    places = centroids.places.copy()
    places[filled] = totals[filled, :-1] // totals[filled, -1:]
    steps = np.sqrt(((places - centroids.places).astype(np.float64) ** 2).sum(axis=1))
    others = np.array([np.delete(steps, c).max(initial=0.0) for c in range(len(steps))])
    return Centroids(places, centroids.drift + steps + others)


def cluster_vectors(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
    size: int = SIZE, scale: int = SCALE, seed: str = SEED,
) -> tuple[DataFrame, Centroids]:
    """Cluster vectors by ``rounds`` of assigning them and moving centroids.

    Returns (key, ``cluster``, ``distance``) for every usable vector, with the
    squared distance to its centroid, and the centroids. Other vectors (null,
    of another length, or with a component that is null or not finite) are
    left out. The vectors whose keys have the smallest hashes are the first
    centroids; with fewer vectors than ``clusters``, there are fewer clusters.
    Ties go to the smaller cluster number. Rows that repeat a key are
    clustered separately, and an empty table gives no rows.
    """
    spark = table.sparkSession
    whole = whole_components(F.col(f"`{vector}`"), size, scale)
    usable = table.select(F.col(f"`{key}`").alias(key), whole.alias("vector")).where("vector IS NOT NULL")
    points = numbered(usable, "vectors").withColumn("block", F.shiftright(ROW, PLACE_BITS))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    first = [r["vector"] for r in points.orderBy(order, "vector").limit(clusters).collect()]
    centroids = Centroids(np.array(first, dtype=np.int64).reshape(len(first), size), np.zeros(len(first)))
    result = f"`{key}` {points.schema[key].dataType.simpleString()}, cluster int, distance bigint"
    if not first:
        return spark.createDataFrame([], result), centroids

    # Blocks stay where they are; only the heaps travel between rounds.
    parts = shuffle_partitions(spark)
    points = points.repartition(parts, "block").sortWithinPartitions("block").persist(StorageLevel.DISK_ONLY)
    layout = "block bigint, cluster array<int>, heaps array<array<bigint>>, change array<bigint>"
    state, totals = spark.createDataFrame([], layout), np.zeros((len(first), size + 1), dtype=np.int64)
    try:
        for step in range(rounds + 1):
            assign = _assigner(centroids, _arrow_schema(layout))
            state = stored(points.groupBy("block").cogroup(state.groupBy("block")).applyInArrow(assign, layout), "clusters")
            if step < rounds:
                changes = state.select(F.posexplode("change").alias("at", "by")).where("by <> 0").groupBy("at").agg(F.sum("by"))
                # One number for each component of each centroid.
                for at, by in changes.collect():
                    totals[divmod(at, size + 1)] += by
                centroids = _moved(centroids, totals)
        read = _reader(centroids, _arrow_schema(result))
        found = points.groupBy("block").cogroup(state.groupBy("block")).applyInArrow(read, result)
        return stored(found, "clustered"), centroids
    finally:
        points.unpersist()


def _arrow_schema(layout: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(layout))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector of ``embeddings`` with its cluster and the spread of
    the clusters."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    names = [sha256(",".join(map(str, place)).encode()).hexdigest() for place in centroids.places.tolist()]
    spread = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, spread.get(c, 0), sum(spread.values()), name) for c, name in enumerate(names)]
    of_cluster = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
