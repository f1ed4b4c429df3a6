"""Operators that turn a raw text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Serialise this package by value in task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
