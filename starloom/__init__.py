"""Starloom: a star-schema sales warehouse for marketplace order extracts, built on PySpark."""

__version__ = "0.1.0"
