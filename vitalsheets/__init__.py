"""Mortality line lists, data quality checks and statistics from death certificates on Spark."""

__version__ = "0.1.0"
