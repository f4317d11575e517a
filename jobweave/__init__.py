"""Job-market data integration on Spark: loading, views, change handling and recommendations."""

__version__ = "0.1.0"
