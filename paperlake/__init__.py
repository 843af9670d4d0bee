"""paperlake: preprint ingestion, text acquisition, semantic chunking and retrieval on Spark.

The package is organised by role:

- ``functions``: Column-level helpers (identifiers, white space, tokens, hashing, vectors).
- ``sources``: readers and writers for harvested metadata, id lists, caches and tables.
- ``operators``: DataFrame-to-DataFrame building blocks (metadata, acquisition, extraction,
  chunking, lexical and dense retrieval, fusion, reranking, evaluation, prompt packing).
- ``plans``: whole jobs that read named tables from a folder and compose the operators.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Send this package's functions to executors by value.

    UDFs and task functions defined here then run on workers where the package is not
    installed; an installed copy is not needed, and an installed one is simply not used.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
