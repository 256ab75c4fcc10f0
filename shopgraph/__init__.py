"""A manufacturing graph and shop-floor event traces, built and queried with PySpark."""

__version__ = "0.1.0"
