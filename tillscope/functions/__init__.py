"""Reusable Spark column expressions that define the business rules."""
