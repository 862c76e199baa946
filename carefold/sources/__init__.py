"""Table sources and sinks: extracts, job outputs, scratch storage and JSON Lines."""
