"""snaplake: snapshot-based lakehouse pipelines on Spark.

Raw CSV files land in dated bronze snapshots, are cleaned and typed into
silver Parquet behind a fail-fast quality gate, and are modelled in gold as a
star schema (dimension with surrogate keys, fact partitioned by year) plus
precomputed aggregates: yearly totals, top-N rankings with ties and
per-capita ratios.

Subpackages:

* ``functions``  -- column expressions (missing tokens, year coercion,
  half-to-even rounding, snapshot paths).
* ``operators``  -- generic ``DataFrame -> DataFrame`` building blocks
  (column hygiene, quality rules, surrogate keys, lookups, top-N).
* ``sources``    -- the lake layout, snapshot listing, landed CSV parsing and
  snapshot-scoped readers and writers.
* ``plans``      -- the emissions model: bronze, silver and gold jobs and the
  reports built on them.
* ``streaming``  -- incremental versions of the silver, gold and gate jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]


def _pickle_by_value() -> None:
    """Ship this package's functions to Python workers by value.

    The few steps that run Python on executors (landing file copies, name
    folding) then need no installed copy of the package on the cluster.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
