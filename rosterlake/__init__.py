"""Load, validate, back up, restore and report on HR tables with Apache Spark."""

__version__ = "0.1.0"
