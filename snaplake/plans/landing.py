"""Bronze landing: snapshot listing, landed-file checks, CSV parsing and the
silver job that starts from raw CSV files.

``landed_files`` is a binary file listing (path, modification_time, length,
content). Listing-only queries select the metadata columns, so the scan never
reads file contents.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import OUTCOME_ERROR, coercion_outcome, whole_number
from ..functions.paths import SNAPSHOT_PREFIX, file_name, is_iso_date, iso_date, snapshot_of_path
from ..functions.text import MISSING_TOKENS
from ..operators.columns import ColumnError, col
from ..operators.history import consecutive_steps, pair_with_previous
from ..operators.quality import expect_non_empty, expect_true, quality_gate
from ..session import arrow_batch_bytes, stored, work_dir
from ..sources.csv_files import BATCH_BYTES, data_records, file_headers, file_records, header_collisions, typed_cells
from ..sources.lake import SUCCESS_MARKER, directory_files, read_snapshot, snapshot_dir, write_snapshot
from ..sources.tables import read_table
from .silver import FIRST_YEAR, as_of_date

TEXT_COLUMNS = ("country", "year", "iso_code", "continent")
NOTE_COLUMN = "source_note"
NUMBER_COLUMNS = (
    "population",
    "gdp",
    "co2",
    "coal_co2",
    "oil_co2",
    "gas_co2",
    "cement_co2",
    "flaring_co2",
    "methane",
    "nitrous_oxide",
    "share_global_co2",
)
CSV_COLUMNS = TEXT_COLUMNS + NUMBER_COLUMNS


class SnapshotError(ValueError):
    """No usable snapshot, or the requested one does not exist."""


class CsvReadError(ValueError):
    """A landed file cannot be read: a long record, a non-numeric measure,
    or header names that collide after normalization."""


# ------------------------------------------------------------ listing


def snapshot_listing(files: DataFrame) -> DataFrame:
    """Distinct snapshot values with file count, bytes and ISO validity."""
    tagged = files.select(snapshot_of_path(F.col("path")).alias("snapshot_date"), "length")
    g = tagged.where(F.col("snapshot_date").isNotNull()).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("length").cast("long").alias("total_bytes")
    )
    return g.withColumn("is_iso", is_iso_date(F.col("snapshot_date")))


def resolved_snapshot(files: DataFrame, requested: str | None = None) -> DataFrame:
    """One row: the requested snapshot if present, else the greatest valid ISO
    date. A missing request or no valid snapshot fails the job."""
    values = files.select(snapshot_of_path(F.col("path")).alias("v")).where(F.col("v").isNotNull())
    if requested is not None:
        found = F.count_if(F.col("v") == F.lit(requested)) > 0
        pick = F.when(found & iso_date(F.lit(requested)).isNotNull(), iso_date(F.lit(requested))).otherwise(
            F.raise_error(F.lit(f"snapshot {requested} not found"))
        )
    else:
        latest = F.max(iso_date(F.col("v")))
        pick = F.when(latest.isNotNull(), latest).otherwise(F.raise_error(F.lit("no valid snapshot")))
    return values.agg(pick.cast("date").alias("snapshot_date"))


def resolve_snapshot(files: DataFrame, requested: str | None = None) -> str:
    """Driver-side form of :func:`resolved_snapshot`, as ISO text."""
    try:
        row = resolved_snapshot(files, requested).first()
    except Exception as err:  # the job raised through raise_error
        raise SnapshotError(str(err).splitlines()[0]) from err
    return row["snapshot_date"].isoformat()


def greatest_valid_snapshot(files: DataFrame) -> str | None:
    row = files.select(iso_date(snapshot_of_path(F.col("path"))).alias("d")).agg(F.max("d").alias("d")).first()
    return row["d"].isoformat() if row and row["d"] is not None else None


def invalid_dirs(files: DataFrame) -> DataFrame:
    """Files under a snapshot value that is not a valid ISO date, and whether
    that text would beat the real latest date in a plain text maximum."""
    latest = greatest_valid_snapshot(files)
    tagged = files.select("path", snapshot_of_path(F.col("path")).alias("snapshot_value"), "length")
    bad = tagged.where(F.col("snapshot_value").isNotNull() & ~is_iso_date(F.col("snapshot_value")))
    beats = F.col("snapshot_value") > F.lit(latest) if latest is not None else F.lit(True)
    return bad.withColumn("beats_latest", beats)


def late_files(files: DataFrame) -> DataFrame:
    """Files written at or after midnight of the next snapshot's date."""
    tagged = files.select(
        "path", iso_date(snapshot_of_path(F.col("path"))).alias("snapshot_date"), "modification_time"
    ).where(F.col("snapshot_date").isNotNull())
    dates = tagged.select("snapshot_date").distinct()
    # One row per snapshot date: small enough to broadcast at any scale.
    steps = dates.select(
        "snapshot_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("next_date")
    ).where(F.col("next_date").isNotNull())
    joined = tagged.join(F.broadcast(steps), "snapshot_date")
    mod = F.col("modification_time").cast("timestamp_ntz")
    late = joined.where(mod >= F.col("next_date").cast("timestamp_ntz"))
    return late.select(
        "path",
        "snapshot_date",
        "next_date",
        mod.alias("modification_time"),
        F.timestamp_diff("DAY", F.col("snapshot_date").cast("timestamp_ntz"), mod)
        .cast("long")
        .alias("days_late"),
    )


# ------------------------------------------------------------ file shape


def header_names(files: DataFrame) -> DataFrame:
    """Per non-empty file and header position: raw name, normalized name and
    whether it collides with another position of the same file."""
    layout = file_headers(file_records(files, headers_only=True))
    zipped = F.arrays_zip(
        F.col("raw_names").alias("raw_name"),
        F.col("names").alias("column_name"),
        header_collisions(F.col("names")).alias("collides"),
    )
    ex = layout.select("path", F.posexplode(zipped).alias("pos", "h"))
    return ex.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("h.raw_name").alias("raw_name"),
        F.col("h.column_name").alias("column_name"),
        F.col("h.collides").alias("collides"),
    )


def raw_shape(files: DataFrame) -> DataFrame:
    """Per file (empty ones included): data records, header fields, and
    records shorter or longer than the header."""
    records = file_records(files).select("path", "record_no", "width")
    heads = records.where("record_no = 0").select("path", F.col("width").alias("columns"))
    width, columns = F.col("width"), F.col("columns")
    shapes = records.join(heads, "path").groupBy("path", "columns").agg(
        F.count_if(F.col("record_no") > 0).alias("data_rows"),
        F.count_if((F.col("record_no") > 0) & (width < columns)).alias("short_rows"),
        F.count_if((F.col("record_no") > 0) & (width > columns)).alias("long_rows"),
    )
    every = files.select("path").join(shapes, "path", "left").fillna(0)
    return every.select("path", "data_rows", "columns", "short_rows", "long_rows")


def long_records(files: DataFrame) -> DataFrame:
    """Data records with more fields than their file's header."""
    recs = data_records(file_records(files))
    return recs.select(
        "path",
        "record_no",
        F.col("width").alias("fields"),
        F.size("names").cast("int").alias("header_fields"),
    ).where(F.col("fields") > F.col("header_fields"))


def schema_changes(files: DataFrame) -> DataFrame:
    """Normalized columns that appear or vanish between consecutive valid
    snapshots (each snapshot's columns are the union over its files).

    Headers are read once; each snapshot's column set is paired with the
    previous snapshot's by :func:`pair_with_previous`.
    """
    layout = file_headers(file_records(files, headers_only=True))
    cols = (
        layout.select(iso_date(F.col("snapshot")).alias("snapshot_date"), F.explode("names").alias("column_name"))
        .where(F.col("snapshot_date").isNotNull())
        .distinct()
    )
    dates = files.select(iso_date(snapshot_of_path(F.col("path"))).alias("snapshot_date"))
    both = pair_with_previous(cols, consecutive_steps(dates, "snapshot_date"), "snapshot_date", ["column_name"])
    change = F.when(~F.col("in_old"), F.lit("added")).when(~F.col("in_new"), F.lit("removed"))
    return both.where(change.isNotNull()).select("snapshot_date", "previous_date", "column_name", change.alias("change"))


_INT_TEXT = r"^[+-]?[0-9]+\z"
_BOOL_TEXTS = ["True", "False", "TRUE", "FALSE", "true", "false"]


def cell_types(cells: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Per snapshot and column of ``cells`` (``snapshot``, ``column_name``, ``v``):
    long, double, boolean or string, as a CSV reader infers them.

    Missing tokens are gaps; an integer column with gaps is double, a boolean
    column with gaps is string, an all-missing column is double. Cells are
    counted per class in one partial-combined aggregate.
    """
    v = F.col("v")
    present = v.isNotNull() & ~v.isin(list(tokens))
    g = cells.groupBy("snapshot", "column_name").agg(
        F.count_if(~present).alias("gaps"),
        F.count_if(present).alias("values"),
        F.count_if(present & v.rlike(_INT_TEXT) & v.try_cast("long").isNotNull()).alias("ints"),
        F.count_if(present & v.rlike(r"^\s*" + _DECIMAL_BODY + r"\s*\z")).alias("numbers"),
        F.count_if(present & v.isin(_BOOL_TEXTS)).alias("bools"),
    )
    t = (
        F.when(F.col("values") == 0, F.lit("double"))
        .when(F.col("ints") == F.col("values"), F.when(F.col("gaps") > 0, F.lit("double")).otherwise(F.lit("long")))
        .when(F.col("numbers") == F.col("values"), F.lit("double"))
        .when(F.col("bools") == F.col("values"), F.when(F.col("gaps") > 0, F.lit("string")).otherwise(F.lit("boolean")))
        .otherwise(F.lit("string"))
    )
    return g.select("snapshot", "column_name", t.alias("type"))


def inferred_types(files: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """The type of each snapshot's normalized columns, see :func:`cell_types`."""
    recs = data_records(file_records(files))
    cells = recs.select(
        "snapshot",
        F.posexplode(F.arrays_zip(F.col("names").alias("n"), F.col("fields").alias("v"))).alias("pos", "c"),
    ).select("snapshot", F.col("c.n").alias("column_name"), F.col("c.v").alias("v"))
    types = cell_types(cells.where(F.col("column_name").isNotNull()), tokens)
    return types.select(F.col("snapshot").alias("snapshot_date"), "column_name", F.col("type").alias("inferred_type"))


_DECIMAL_BODY = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


# ------------------------------------------------------------ reading


def snapshot_files(files: DataFrame, snapshot: str) -> DataFrame:
    """Files whose snapshot value is exactly ``snapshot``."""
    return files.where(snapshot_of_path(F.col("path")) == F.lit(snapshot))


def header_summary(headers: DataFrame) -> tuple[list[str], str | None]:
    """Union of normalized header names in first-seen order, and a file whose
    headers collide after normalization (or None). One job; a row per distinct
    name reaches the driver."""
    heads = headers.withColumn("__collides", F.exists(header_collisions(F.col("names")), lambda x: x))
    names = heads.select("path", "__collides", F.posexplode("names").alias("pos", "name"))
    rows = (
        names.groupBy("name")
        .agg(
            F.min(F.struct("path", "pos")).alias("at"),
            F.max(F.when(F.col("__collides"), F.col("path"))).alias("bad"),
        )
        .collect()
    )
    rows.sort(key=lambda r: (r["at"]["path"], r["at"]["pos"]))
    bad = next((r["bad"] for r in rows if r["bad"] is not None), None)
    return [r["name"] for r in rows], bad


def typed_records(records: DataFrame, present: list[str]) -> DataFrame:
    """Data records with the columns that their files have: the four text
    columns and notes as strings, every other one as double, and ``__problem``
    (see :func:`typed_cells`). Stored, so that checks and the write read typed
    columns instead of parsing twice."""
    texts = [*TEXT_COLUMNS, *(c for c in present if c == NOTE_COLUMN)]
    numbers = [c for c in NUMBER_COLUMNS if c in present] + [c for c in present if c not in (*CSV_COLUMNS, NOTE_COLUMN)]
    return stored(typed_cells(data_records(records), texts, numbers), "typed-records")


def parse_snapshot(files: DataFrame, snapshot: str) -> tuple[DataFrame, list[str]]:
    """Typed records of one snapshot's files, and the names of their columns.
    Raises on the first record that can't be read."""
    records = file_records(snapshot_files(files, snapshot))
    present, collided = header_summary(file_headers(records))
    if collided is not None:
        raise CsvReadError(f"headers of {collided} collide after normalization")
    typed = typed_records(records, present)
    bad = typed.where("__problem IS NOT NULL").agg(F.min(F.struct("__path", "__record_no", "__problem"))).first()[0]
    if bad is not None:
        raise CsvReadError(f"snapshot {snapshot}: {bad['__problem']} in {bad['__path']} record {bad['__record_no']}")
    return typed, present


def read_snapshot_csv(files: DataFrame, snapshot: str) -> DataFrame:
    """Parse one snapshot's CSV files into the fixed landed columns; columns
    that no file has are null. One record that can't be read fails the read."""
    typed, _ = parse_snapshot(files, snapshot)
    return typed.select(*[F.col(c) if c in typed.columns else F.lit(None).cast("double").alias(c) for c in CSV_COLUMNS])


# ------------------------------------------------------------ landing


def land_files(files: DataFrame, source_segment: str, bronze_root: str, landed_on: str) -> DataFrame:
    """Copy the files under directory segment ``source_segment`` unchanged to
    ``<bronze>/snapshot_date=<landed_on>/`` and return the manifest.

    Executors write the bytes (one file per row, no driver round trip) into a
    fresh staging folder; only after every file is written does the driver
    replace the dated directory with it, so a failed landing leaves the old
    one in place and other dates are never touched.
    """
    spark = files.sparkSession
    seg = F.concat(F.lit("/"), F.lit(source_segment), F.lit("/"))
    src = files.where(F.instr(F.concat(F.lit("/"), F.col("path")), seg) > 0).select(
        "path", file_name(F.col("path")).alias("file_name"), "content"
    )
    dup = src.groupBy("file_name").count().where("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"file name {dup[0]['file_name']!r} occurs twice under {source_segment}")
    if src.isEmpty():
        raise ValueError(f"no file to land under {source_segment}")
    staging = f"{bronze_root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    target = snapshot_dir(bronze_root, landed_on)

    def write_batches(batches):
        import pandas as pd
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(_as_uri(staging))
        filesystem.create_dir(base, recursive=True)
        for pdf in batches:
            out = []
            for name, content in zip(pdf["file_name"], pdf["content"]):
                data = bytes(content) if content is not None else b""
                with filesystem.open_output_stream(f"{base}/{name}") as fh:
                    fh.write(data)
                out.append((name, len(data)))
            yield pd.DataFrame(out, columns=["file_name", "length"])

    manifest = src.select("file_name", "content").mapInPandas(write_batches, "file_name string, length long")
    with arrow_batch_bytes(spark, BATCH_BYTES):
        rows = manifest.collect()  # one small row per landed file
    day = dt.date.fromisoformat(landed_on)
    listing = spark.createDataFrame(
        [(r["file_name"], int(r["length"]), day) for r in rows], "file_name string, length long, landed_on date"
    )
    # Spark's overwrite replaces the dated directory with the landing's own
    # Parquet manifest; the staged files are then moved in beside it. Nothing
    # else under the bronze root changes.
    listing.coalesce(1).write.mode("overwrite").parquet(target)
    _move_staged_files(spark, staging, target)
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(target)


def _move_staged_files(spark: SparkSession, staging: str, target: str) -> None:
    """Move every staged file into ``target`` and drop the staging folder this
    run created. Files in ``target`` from an earlier landing were already
    removed by the overwrite that wrote the manifest."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path
    staging_path, target_path = hpath(staging), hpath(target)
    fs = target_path.getFileSystem(conf)
    if fs.exists(staging_path):
        for status in fs.listStatus(staging_path):
            src_path = status.getPath()
            if not fs.rename(src_path, hpath(target_path, src_path.getName())):
                raise OSError(f"{src_path} could not be moved to {target}; it stays in the staging folder")
        fs.delete(staging_path, True)


def _as_uri(path: str) -> str:
    return path if "://" in path else f"file://{path}" if path.startswith("/") else path


def read_landed_dir(spark: SparkSession, directory: str) -> DataFrame:
    """List a landed directory as (path, modification_time, length, content).

    Every landed file is read, whatever its ending; the manifest is not. Spark
    can't read names that start with ``_`` or ``.``, so these raise.
    """
    record = spark.read.option("pathGlobFilter", "*.parquet").parquet(directory)
    own = {SUCCESS_MARKER, *(path.rsplit("/", 1)[-1] for path in record.inputFiles())}
    names = [name for name, _ in directory_files(spark, directory) if name not in own]
    hidden = [name for name in names if name.startswith(("_", "."))]
    if hidden:
        raise ValueError(f"landed files with hidden names can't be read: {', '.join(sorted(hidden))}")
    return (
        spark.read.format("binaryFile")
        .load([f"{directory}/" + re.sub(r"([{}\[\]*?\\])", r"\\\1", name) for name in names])
        .select("path", "modificationTime", "length", "content")
        .withColumnRenamed("modificationTime", "modification_time")
    )


# ------------------------------------------------------------ silver from CSV


def silver_from_csv(
    files: DataFrame,
    silver_root: str,
    snapshot: str | None = None,
    as_of: str | dt.date | None = None,
) -> tuple[DataFrame, dict]:
    """The silver job from raw CSV files: resolve, parse, normalize, coerce the
    year, drop incomplete rows, gate, publish. Returns the written rows and a
    profile (raw rows and columns).

    All row checks (fractional years, emptiness, year range, negative co2)
    share one aggregate, run in that order before anything is written.
    """
    date = resolve_snapshot(files, snapshot)
    typed, present = parse_snapshot(files, date)
    missing = [c for c in ("country", "year") if c not in present]
    if missing:
        raise ColumnError(f"snapshot {date} lacks required columns: {', '.join(missing)}")
    columns = [c for c in CSV_COLUMNS if c in present] + [c for c in present if c not in CSV_COLUMNS]
    year_text = F.col("year")
    typed = typed.withColumns({"year": whole_number(year_text), "__year_outcome": coercion_outcome(year_text)})
    kept = F.col("country").isNotNull() & F.col("year").isNotNull()
    year_max = as_of_date(as_of).year
    rules = [
        expect_true("fraction_year", F.col("__year_outcome") == F.lit(OUTCOME_ERROR)),
        expect_non_empty("empty", rows=kept),
        expect_true("year_range", kept & ((F.col("year") < FIRST_YEAR) | (F.col("year") > year_max))),
        expect_true("negative_co2", kept & (F.col("co2") < 0) if "co2" in columns else F.lit(False)),
        # Not a check: counts the raw records for the run's profile.
        expect_non_empty("raw_rows"),
    ]
    counts = quality_gate(typed, rules)
    rows = typed.where(kept).select(*[col(c) for c in columns])
    write_snapshot(rows, silver_root, date)
    out = read_snapshot(files.sparkSession, silver_root, date)
    profile = {"snapshot": date, "raw_rows": counts["raw_rows"], "columns": len(present)}
    return out, profile


# ------------------------------------------------- queries over a data folder


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _files(spark, data_dir).select("path", "modification_time", "length")


def list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot directory values with file counts, bytes and ISO validity."""
    return snapshot_listing(_listing(spark, data_dir))


def resolve_latest_snapshot(spark: SparkSession, data_dir: str, requested: str | None = None) -> DataFrame:
    """The snapshot a run works on: the requested one, else the newest valid."""
    return resolved_snapshot(_listing(spark, data_dir), requested)


def invalid_snapshot_dirs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files under snapshot directories that are not valid ISO dates."""
    return invalid_dirs(_listing(spark, data_dir))


def late_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files written after the next snapshot's date."""
    return late_files(_listing(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's raw header names and their normalized forms."""
    return header_names(_files(spark, data_dir))


def profile_raw_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw record and column counts of every landed file."""
    return raw_shape(_files(spark, data_dir))


def malformed_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with more fields than their file's header."""
    return long_records(_files(spark, data_dir))


def snapshot_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that appear or vanish between consecutive valid snapshots."""
    return schema_changes(_files(spark, data_dir))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of every landed column per snapshot."""
    return inferred_types(_files(spark, data_dir))


def read_landed_csv(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """Rows of one snapshot's CSV files (the newest valid one by default)."""
    files = _files(spark, data_dir)
    date = snapshot or resolve_snapshot(files)
    return read_snapshot_csv(files, date)


def land_bronze_snapshot(
    spark: SparkSession,
    data_dir: str,
    bronze_root: str | None = None,
    source: str | None = None,
    landed_on: str | None = None,
) -> DataFrame:
    """Land one snapshot's files unchanged under a dated bronze directory."""
    files = _files(spark, data_dir)
    segment = source or f"{SNAPSHOT_PREFIX}{resolve_snapshot(files)}"
    day = landed_on or dt.date.today().isoformat()
    return land_files(files, segment, bronze_root or work_dir(spark, "bronze"), day)


def silver_from_landed_csv(
    spark: SparkSession,
    data_dir: str,
    silver_root: str | None = None,
    snapshot: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """The silver job end to end from the landed CSV files."""
    out, _ = silver_from_csv(_files(spark, data_dir), silver_root or work_dir(spark, "silver"), snapshot, as_of)
    return out


# ------------------------------------------- reference SQL (DuckDB dialect)

_SNAP_SQL = "CASE WHEN regexp_matches(path, '(^|/)snapshot_date=') THEN regexp_extract(path, '(^|/)snapshot_date=([^/]*)', 2) END"
_ISO_SQL = "(regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL)"

LIST_SNAPSHOTS_SQL = f"""
WITH t AS (SELECT {_SNAP_SQL} AS snapshot_date, length FROM landed_files)
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS file_count, CAST(sum(length) AS BIGINT) AS total_bytes,
       coalesce({_ISO_SQL.format(v='snapshot_date')}, false) AS is_iso
FROM t WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date"""

RESOLVE_LATEST_SNAPSHOT_SQL = f"""
WITH t AS (SELECT {_SNAP_SQL} AS v FROM landed_files)
SELECT max(CAST(v AS DATE)) AS snapshot_date FROM t WHERE v IS NOT NULL AND {_ISO_SQL.format(v='v')}"""

INVALID_SNAPSHOT_DIRS_SQL = f"""
WITH t AS (SELECT path, {_SNAP_SQL} AS snapshot_value, length FROM landed_files),
latest AS (SELECT max(snapshot_value) AS m FROM t WHERE snapshot_value IS NOT NULL
           AND {_ISO_SQL.format(v='snapshot_value')})
SELECT path, snapshot_value, length, snapshot_value > (SELECT m FROM latest) AS beats_latest
FROM t WHERE snapshot_value IS NOT NULL AND NOT coalesce({_ISO_SQL.format(v='snapshot_value')}, false)"""

LATE_LANDED_FILES_SQL = f"""
WITH t AS (SELECT path, {_SNAP_SQL} AS v, modification_time FROM landed_files),
f AS (SELECT path, CAST(v AS DATE) AS snapshot_date, modification_time FROM t
      WHERE v IS NOT NULL AND {_ISO_SQL.format(v='v')}),
d AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
      FROM (SELECT DISTINCT snapshot_date FROM f))
SELECT f.path, f.snapshot_date, d.next_date, f.modification_time,
       CAST(floor(epoch_us(f.modification_time - CAST(f.snapshot_date AS TIMESTAMP)) / 86400000000) AS BIGINT)
         AS days_late
FROM f JOIN d USING (snapshot_date)
WHERE d.next_date IS NOT NULL AND f.modification_time >= CAST(d.next_date AS TIMESTAMP)"""
