"""Country-level climate and energy analytics on Apache Spark."""

__version__ = "0.1.0"
