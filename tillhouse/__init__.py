"""Build, query and evaluate a sales warehouse on Apache Spark."""

__version__ = "0.1.0"
