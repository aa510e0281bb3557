"""Price and supplier analytics for purchasing teams, built on Apache Spark."""

__version__ = "0.1.0"
