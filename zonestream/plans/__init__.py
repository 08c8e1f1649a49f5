"""Named jobs over the stored tables: batch and streaming."""
