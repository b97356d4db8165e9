"""Combinations of attribute values that mark out unusually risky loans.

Groups are searched level by level: a combination can only be large enough if all combinations with
one value less are.  Each task turns its loans into bit sets, one per common value, and counts a
combination by intersecting them; the counts of all tasks are then added up.  Every loan lies in at
most ``C(attributes, k)`` groups of ``k`` attributes, so with groups of 1 % or more there are at most
100 times as many, whatever the number of loans.  That bounds what the driver sees.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Group = tuple[int, ...]


def _values(rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return rows.select(*[F.col(a).cast("string").alias(a) for a in attributes], F.coalesce("IsDefault", F.lit(0)).alias("IsDefault"))


def _candidates(known: set[Group], attribute_of: Sequence[int]) -> list[Group]:
    """Groups with one value more than the known ones, all of whose parts are known."""
    by_start = defaultdict(list)
    for group in sorted(known):
        by_start[group[:-1]].append(group[-1])
    return [
        group
        for start, lasts in by_start.items()
        for a, b in combinations(lasts, 2)
        if attribute_of[a] != attribute_of[b] and known.issuperset(combinations(group := (*start, a, b), len(start) + 1))
    ]


def _count(rows: DataFrame, groups: list[Group], items: list[tuple[str, str]]) -> dict[Group, tuple[int, int]]:
    """Loans and defaults of each group; ``items`` are the (attribute, value) pairs that groups refer to."""
    attributes = sorted({a for a, _ in items})
    codes = {a: {v: i for i, (b, v) in enumerate(items) if b == a} for a in attributes}
    # Groups that differ in their last value only are intersected together.
    by_start = defaultdict(list)
    for at, group in enumerate(groups):
        by_start[group[:-1]].append((at, group[-1]))
    steps = [(list(start), *map(np.array, zip(*ends))) for start, ends in by_start.items()]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loans, defaults = np.zeros(len(groups), np.int64), np.zeros(len(groups), np.int64)
        for batch in batches:
            held = np.concatenate([
                np.packbits(batch[a].map(codes[a]).to_numpy(float)[None, :] == np.array([*codes[a].values()])[:, None], axis=1) for a in attributes
            ])
            bits = np.empty_like(held)
            bits[[i for a in attributes for i in codes[a].values()]] = held
            bad = np.packbits(batch["IsDefault"].to_numpy() == 1)
            for start, at, last in steps:
                together = bits[last] & np.bitwise_and.reduce(bits[start], axis=0)
                loans[at] += np.bitwise_count(together).sum(axis=1, dtype=np.int64)
                defaults[at] += np.bitwise_count(together & bad).sum(axis=1, dtype=np.int64)
        yield pd.DataFrame({"at": np.arange(len(groups)), "loans": loans, "defaults": defaults})[loans > 0]

    counted = rows.mapInPandas(count, "at long, loans long, defaults long").groupBy("at").agg(F.sum("loans"), F.sum("defaults"))
    return {groups[at]: (loans, defaults) for at, loans, defaults in counted.collect()}


def risky_subgroups(
    loans: DataFrame, attributes: Sequence[str], least_attributes: int = 3, least_share: float = 0.01, least_lift: float = 1.5
) -> DataFrame:
    """Groups of loans that share values in ``least_attributes`` attributes or more and default unusually often.

    A group holds at least ``least_share`` of all loans, has at least ``least_lift`` times their default
    share, and a greater one than each group with one value less.  One column per attribute, null
    where it does not define the group, then ``total_loans`` and ``total_defaults``.  ``loans`` is read once a
    level, so store it first.
    """
    spark, rows = loans.sparkSession, _values(loans, attributes)
    total, bad = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("IsDefault"), F.lit(0))).first()
    cells = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
    least = ceil(Fraction(str(least_share)) * total)
    common = (
        rows.select("IsDefault", F.inline(cells)).where("value IS NOT NULL").groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("IsDefault").alias("defaults")).where(F.col("loans") >= least).collect()
    )
    common.sort(key=lambda r: (attributes.index(r["attribute"]), r["value"]))
    items = [(r["attribute"], r["value"]) for r in common]
    attribute_of = [attributes.index(a) for a, _ in items]
    counts: dict[Group, tuple[int, int]] = {(i,): (r["loans"], r["defaults"]) for i, r in enumerate(common)}
    level = set(counts)
    while candidates := _candidates(level, attribute_of):
        large = {g: c for g, c in _count(rows, candidates, items).items() if c[0] >= least}
        counts |= large
        level = set(large)

    def stands_out(group: Group) -> bool:
        n, d = counts[group]
        parts = (counts[part] for part in combinations(group, len(group) - 1))
        return d * total >= Fraction(str(least_lift)) * bad * n and all(d * m > e * n for m, e in parts)

    found = [
        (*[dict(items[i] for i in group).get(a) for a in attributes], *counts[group])
        for group in counts if len(group) >= least_attributes and stands_out(group)
    ]
    schema = ", ".join(f"`{a}` string" for a in attributes) + ", total_loans long, total_defaults long"
    types = {f.name: f.dataType for f in loans.schema.fields}
    return spark.createDataFrame(found, schema).select(*[F.col(a).cast(types[a]).alias(a) for a in attributes], "total_loans", "total_defaults")
