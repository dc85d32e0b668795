"""Spark jobs that turn landed grocery-catalog data into clean, comparable price tables.

The package is organised by concern:

- ``functions``: column expressions (text cleaning, prices, pack sizes, timestamps, URLs)
- ``sources``: readers and extractors for landed files, pages, API responses and saved HTML
- ``operators``: table-level normalization, validation, deduplication, matching and analytics
- ``plans``: end-to-end import jobs, manifests and run reports
- ``streaming``: Structured Streaming versions of the landing and normalization jobs
- ``jobs``: one ``(spark, root, ...)`` entry point per named job over a folder of tables
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's functions by value into Python tasks.

    The Arrow stages (NFKC, HTML parsing, model scoring) are defined here; pickling them by value
    lets executors run them without the package being installed on every node.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
