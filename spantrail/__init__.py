"""spantrail: trace analytics as Spark DataFrame jobs.

Raw trace records (JSON trace events, kernel scheduler events, counter samples,
process records, stack samples, heap dumps and text logs) are turned into slice,
scheduling, counter and graph tables, and analysed with interval joins, tree and
graph operators and ready-made CPU, memory, power and app reports.

Every job is a function of DataFrames; the ``plans`` modules also expose one
function per report taking ``(spark, data_dir)`` that reads the corpus tables
from ``data_dir``.
"""

__all__ = ["sources", "operators", "functions", "plans", "streaming"]


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers that run pandas UDFs do not
    need the package installed (on a cluster it can still be shipped with ``--py-files``)."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
