"""Retail point-of-sale KPIs on Spark: data health, promotions, price index and profiles."""

__version__ = "0.1.0"
