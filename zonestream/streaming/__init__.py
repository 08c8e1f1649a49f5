"""Streaming jobs and the runner that keeps a group of queries together."""
