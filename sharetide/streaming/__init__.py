"""Structured Streaming jobs that maintain tables incrementally.

A quarter can be restated years later, so the jobs use no watermarks and never drop late data. Each job stores its
checkpoints and tables in one folder, and resumes from that folder on restart without losing or duplicating rows.
"""
