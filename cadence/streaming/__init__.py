"""Incremental maintenance of the weekly feature table from a stream of events."""
