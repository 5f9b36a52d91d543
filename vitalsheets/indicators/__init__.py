"""Jobs that count deaths and hospital stays."""
