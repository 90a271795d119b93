"""Joins on keys that may be NULL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``left.join(right, keys, how)`` with NULL equal to NULL; the keys come from ``left``."""
    renamed = right.select(*[right[c].alias(f"_right_{c}") if c in keys else right[c] for c in right.columns])
    same = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_right_{c}"]) for c in keys])
    return left.join(renamed, same, how).drop(*[f"_right_{c}" for c in keys])
