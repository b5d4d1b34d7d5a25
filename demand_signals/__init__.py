"""Consumer-demand analytics on Spark: sales, searches and social posts by theme."""

__version__ = "0.1.0"
