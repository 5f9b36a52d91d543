"""Jobs that fit a model or apply coding rules."""
