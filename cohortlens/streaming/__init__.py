"""Structured Streaming forms of the predict job and its per-student and daily tables."""
