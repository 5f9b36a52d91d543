"""Tests for the vitalsheets library."""
