"""Table and topic sources, and the sinks jobs write to."""
