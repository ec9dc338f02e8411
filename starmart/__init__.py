"""Build, validate, maintain and query star schemas with Spark."""

__version__ = "0.1.0"
