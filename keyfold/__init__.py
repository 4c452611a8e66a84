"""keyfold: keyed catalog ingest, merge, search and webhook delivery on Spark.

The library keeps a product catalog keyed case-insensitively on ``sku`` and a
table of webhook subscriptions.  Every job is a DataFrame plan: CSV uploads are
deduplicated and merged into the catalog, request logs are replayed as
set-based updates, and outbound webhook POSTs run on executors.

Subpackages:

* ``functions``  -- column expressions shared by the jobs (keys, trimming,
  LIKE patterns, URL checks).
* ``sources``    -- readers and writers: project tables, CSV uploads and the
  versioned table store.
* ``operators``  -- the DataFrame operators (merge, search, mutate, replay,
  webhooks, delivery, profiling).
* ``plans``      -- named jobs that read the tables from a folder and run the
  operators end to end.
* ``streaming``  -- Structured Streaming versions of the import, request and
  delivery jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when tasks are sent out.

    Executors then need no copy of the package on their import path.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
