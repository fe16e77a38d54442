"""Helpers for building typed literal columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bigint(value: int) -> Column:
    """Return a ``bigint`` literal, which matches the type of a count even for small values."""
    return F.lit(value).cast("bigint")


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal. Unlike ``F.lit``, it stays typed when empty and takes one call."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
