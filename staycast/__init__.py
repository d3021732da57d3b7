"""Point-in-time risk models over hospital records, on Apache Spark."""

__version__ = "0.1.0"
