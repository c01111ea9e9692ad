"""A PySpark bronze/silver/gold data lake that turns viewing events into daily per-user features."""

__version__ = "0.1.0"
