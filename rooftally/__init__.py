"""Clean property listings, train price models and generate quotes on Apache Spark."""

__version__ = "0.1.0"
