"""tidepool: repeatable, recoverable ingestion of API pages on Spark.

Raw pages are fingerprinted and registered in a status ledger, stored as
objects, flattened into typed event rows and merged into a keyed table.
Every step is a DataFrame transformation over many payloads at once.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so the Python helpers that
    run inside tasks (CSV and JSON readers, the fetch canonicaliser) travel
    with each task and executors need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
