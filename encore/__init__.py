"""encore: a Spark-native listening-history warehouse.

Raw streaming-history exports, three lookup caches and three small vocabularies go in; an
enriched track table, a 36-column staging table, a star schema and descriptive listening
analyses come out. Every step is a DataFrame transformation, so the same code runs on one
laptop core or a large cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
