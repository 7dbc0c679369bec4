"""Joins that treat NULL keys as equal, for keys where NULL is a value of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with ``<=>``; the key columns appear once, taken from ``left``.

    Spark plans ``<=>`` keys as ordinary equi-join keys, so this is still a hash or
    sort-merge join, never a nested loop.
    """
    renamed = right.select(
        *[right[k].alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    condition = reduce(
        lambda acc, k: acc & left[k].eqNullSafe(renamed[f"_rk_{k}"]),
        keys[1:],
        left[keys[0]].eqNullSafe(renamed[f"_rk_{keys[0]}"]),
    )
    joined = left.join(renamed, condition, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"_rk_{k}" for k in keys])
