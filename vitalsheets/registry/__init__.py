"""Jobs that build certificate-level and person-level tables."""
