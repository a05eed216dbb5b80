"""Table and export sinks with idempotent writes."""
