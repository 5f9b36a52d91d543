"""Column expressions for dates, text, diagnosis codes and free-text durations."""
