"""eventide: event-time analytics on Spark DataFrames.

The library turns click streams, score changelogs, bids, ticks and product
reports into the results that stream jobs compute: event-time windows,
watermarks and late data, keyed state and timers, stream joins, changelog
aggregation, top-N ranking, row-pattern matching, user functions and file,
JDBC and catalog input and output.

Every operator is a plain function from DataFrames to a DataFrame, so the same
code runs over stored tables (batch) and, where Spark allows it, over
Structured Streaming sources.  Results that depend on the order in which rows
reached a job take that order from explicit columns (``arrived_at``, ``seq``)
instead of from the physical order of a DataFrame.
"""

__all__ = ["session", "sources", "functions", "operators", "streaming", "plans"]


def _ship_by_value() -> None:
    """Send the package's functions to Python workers by value.

    Pandas UDFs and ``mapInPandas`` functions defined here are pickled with
    their code, so executors run them without the package being installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
