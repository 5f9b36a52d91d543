"""Jobs that build, write, resume and update line lists."""
