"""Basketball season analytics and playoff forecasts on Apache Spark."""

__version__ = "0.1.0"
