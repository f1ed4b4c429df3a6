"""Helpers for embedding small lookup tables in a query as literals."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a list or dict literal from JSON, avoiding the per-element JVM calls of `F.lit`."""
    return from_json(lit(json.dumps(value)), data_type)
