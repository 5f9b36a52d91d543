"""Output sinks: report sheets, versioned tables and tables that support upserts."""
