"""Profile, clean, split and segment large tables with Apache Spark."""

__version__ = "0.1.0"
