"""Indicator marts and behavioural analytics over nested app-event logs, built on PySpark."""

__version__ = "0.1.0"
