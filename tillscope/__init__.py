"""Retail customer analytics on Spark: from raw invoice lines to customer segments and findings."""

__version__ = "0.2.0"
