"""Column expressions shared by the operators; all are built-in Spark
functions, so they stay inside whole-stage code generation."""

from satflow.functions.calendar import utc_date, calendar_parts
from satflow.functions.money import usd_value, DEFAULT_PRICE

__all__ = ["utc_date", "calendar_parts", "usd_value", "DEFAULT_PRICE"]
