"""Opening-gap analytics on five-minute bars and trades, built on PySpark."""

__version__ = "0.2.0"
