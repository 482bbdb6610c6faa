"""Sinks that let a job retry writes after a crash without losing or duplicating rows."""
