"""Load, clean, rank and model film box-office data with Apache Spark."""

__version__ = "0.1.0"
