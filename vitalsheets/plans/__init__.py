"""Report definitions and query plans shared across jobs."""
