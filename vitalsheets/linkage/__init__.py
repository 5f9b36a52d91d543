"""Record linkage jobs that identify related certificates."""
