"""Spark jobs that clean nightly student-result feeds, load them and report on them."""

__version__ = "0.1.0"
