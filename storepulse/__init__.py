"""User and product profiles, search, recommendations and store metrics on PySpark."""

__version__ = "0.1.0"
