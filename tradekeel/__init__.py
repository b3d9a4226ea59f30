"""A Spark warehouse for crypto trades with ingestion, valuation, quality checks and repairs."""

__version__ = "0.1.0"
