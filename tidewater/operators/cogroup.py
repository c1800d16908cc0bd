"""Cogroup: for each key in any input, one bag of values per input.

Inputs are tagged and unioned, then grouped once, so any number of inputs
costs a single shuffle. Bags keep repeats and are sorted; values are wrapped
in a struct before collecting because ``collect_list`` skips NULLs, which
would lose NULL values from the bags. A key absent from an input gets an
empty bag, never NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cogroup(inputs: dict[str, tuple[DataFrame, str, str]], key: str = "key") -> DataFrame:
    """Cogroup ``inputs``: bag name -> (frame, key column, value column).

    Returns ``key`` and one sorted ``array`` column per bag name.
    """
    names = list(inputs)
    frames = {name: (frame.select(F.col(key_col).alias(key),
                                  F.struct(F.col(value_col).alias("v")).alias(f"__v{i}")))
              for i, (name, (frame, key_col, value_col)) in enumerate(inputs.items())}
    # One value column per bag (the bags may differ in type); a row fills only its own.
    value_types = {f"__v{i}": frames[n].schema[f"__v{i}"].dataType for i, n in enumerate(names)}
    union = None
    for i, name in enumerate(names):
        part = frames[name].select(
            key, *[F.col(c) if c == f"__v{i}" else F.lit(None).cast(t).alias(c)
                   for c, t in value_types.items()])
        union = part if union is None else union.unionByName(part)
    aggs = [F.transform(F.sort_array(F.collect_list(f"__v{i}")), lambda s: s["v"]).alias(name)
            for i, name in enumerate(names)]
    return union.groupBy(key).agg(*aggs)


def flatten_pairs(grouped: DataFrame, key: str, left: str, right: str,
                  left_name: str, right_name: str) -> DataFrame:
    """Every (left, right) element pair per key: the inner join the bags stand for.

    Keys with an empty bag on either side give no rows.
    """
    return (grouped.select(key, F.explode(left).alias(left_name), right)
            .select(key, left_name, F.explode(right).alias(right_name)))
