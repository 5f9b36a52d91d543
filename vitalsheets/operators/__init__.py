"""Skew-tolerant DataFrame operations."""
