"""complaintlens: Spark jobs for auditing and analysing consumer complaint exports.

The package is organised by role:

* ``sources``   – reading exports (Parquet or multi-line CSV), the rule lists, writing tables.
* ``functions`` – Column expressions: text cleaning, date and id parsing, recodes.
* ``operators`` – DataFrame -> DataFrame building blocks (profiling, duplicates, trends,
  outcomes, statistics, seasonal decomposition, text features, models, metrics).
* ``plans``     – end-to-end jobs over an export folder, one function per report.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    A few operators run NumPy code on executors (per-partition gradient sums, local
    heavy-hitter candidates, per-series STL). Pickling by value lets those tasks run even
    where the package is not installed on the workers.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
