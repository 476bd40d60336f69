"""Sales data lake on Spark: raw order exports and catalogue feeds to a star schema and reports."""

__version__ = "0.1.0"
