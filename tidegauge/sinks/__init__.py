"""Output sinks with atomic writes."""
