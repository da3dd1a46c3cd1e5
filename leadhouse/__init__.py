"""Leadhouse: a PySpark warehouse for a property brokerage's leads and sales."""

__version__ = "0.2.0"
