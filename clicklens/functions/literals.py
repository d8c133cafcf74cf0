"""Literal column expressions for small lookup tables."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call; ``lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
