"""Build-history analytics for continuous-integration fleets, on Apache Spark."""

__version__ = "0.3.0"
