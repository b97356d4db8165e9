"""What each of several document filters removes, in every order they could run in.

A document's failures are kept as one bit per filter.  The rules that read one text only set their
bits in a scan.  Copies need the whole table: a document fails if its text also stands under a
smaller id, found by a left-semi join on the text's hash, the exact text and the id.  After that
only the counts of each combination of bits matter, at most 2^filters a part of the corpus, and
every order is worked out from them.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.sources.storage import cut_lineage

#: Up to so many hashes of repeated texts (8 bytes each) are broadcast, to compare only their documents.
MOST_BROADCAST_HASHES = 1_000_000


_CAPITALS, _SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


def failed_rules(text: str | None) -> int:
    """One bit for each rule that a text fails; a null text is empty.

    1: under 200 words.  2: fewer distinct words than half of all.  4: over 3 % capitals A to Z.
    8: any of the symbols ``#$%&*|``.  Words are runs of anything but ASCII white space, told apart by case.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    rules = (len(words) < 200, 2 * len(set(words)) < len(words), 100 * capitals > 3 * len(text), len(raw.translate(None, _SYMBOLS)) < len(raw))
    return sum(failed << k for k, failed in enumerate(rules))


@F.pandas_udf(T.IntegerType())
def text_failures(texts: pd.Series) -> pd.Series:
    """:func:`failed_rules` of a column of texts."""
    return pd.Series([failed_rules(text) for text in texts], dtype="int32")


def later_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids (column ``id``) of the documents whose exact text also stands under a smaller id.

    Null texts count as empty ones.  Rows without an id are never copies, and rows that repeat an
    id are no copies of each other.  Only texts whose hash occurs twice are compared.
    """
    said = F.coalesce(F.col(text), F.lit(""))
    hashed = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), said.alias("said"), F.xxhash64(said).alias("hash"))
    repeated = cut_lineage(hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"))
    if repeated.count() <= MOST_BROADCAST_HASHES:
        hashed = hashed.join(F.broadcast(repeated), "hash", "left_semi")
    # Stored, so that the join below deals both sides out anew and can split a text with many copies.
    first = cut_lineage(
        hashed.groupBy("hash", "said").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    )
    d, f = hashed.alias("d"), first.alias("f")
    smaller = (F.col("d.hash") == F.col("f.hash")) & (F.col("d.said") == F.col("f.said")) & (F.col("f.first_id") < F.col("d.id"))
    return d.join(f, smaller, "left_semi").select("id")


def failure_patterns(
    docs: DataFrame,
    failures: Column,
    labels: DataFrame,
    copies_bit: int,
    part: str = "lang",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Documents per part and combination of failures: ``part``, ``pattern``, ``docs``, ``good``, ``toxic``.

    ``pattern`` has the bits of ``failures``, and ``copies_bit`` for texts that stand under a smaller id too.
    ``good`` and ``toxic`` count documents that ``labels`` marks 1 in ``quality`` and ``toxic``; labels of
    unknown documents count nowhere.  A null part is the empty one.  Rows that repeat an id all count,
    with the failures and labels of any of them and the last part by code point.  Rows without an id
    count too, and have no labels.
    """
    zero = F.lit(0)
    judged = docs.select(
        F.col(key).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), failures.alias("pattern"), F.lit(1).alias("n"),
        zero.alias("good"), zero.alias("toxic"),
    )
    no_part = F.lit(None).cast("string").alias("part")
    marked = later_copies(docs, key, text).select("id", no_part, F.lit(copies_bit).alias("pattern"), zero, zero, zero)
    labelled = labels.where(F.col(key).isNotNull()).select(
        F.col(key), no_part, zero, zero, *[F.coalesce(F.col(c) == 1, F.lit(False)).cast("int") for c in ("quality", "toxic")]
    )
    # Rows without an id belong to no other row: they are only counted together where they are alike.
    alone = F.when(F.col("id").isNull(), F.struct("part", "pattern"))
    whole = judged.union(marked).union(labelled).groupBy("id", alone.alias("alone")).agg(
        F.max("part").alias("part"), F.bit_or("pattern").alias("pattern"), F.sum("n").alias("n"),
        F.max("good").alias("good"), F.max("toxic").alias("toxic"),
    )
    return whole.where("n > 0").groupBy("part", "pattern").agg(
        F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def order_effects(patterns: DataFrame, names: str) -> DataFrame:
    """The effect of each filter at each step of every order, per part.

    ``names`` holds one letter per bit of ``pattern``.  One row per ``part``, ``filter_order`` and ``step``,
    with the documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing it but gone before),
    ``unique_fails`` (failing nothing else), ``good_lost`` and ``toxic_lost`` among the removed, and
    ``shapley``, the documents its filter removes summed over all orders.  Every part has all rows.
    """
    size = len(names)
    steps = [
        ("".join(order), at + 1, 1 << names.index(letter), sum(1 << names.index(before) for before in order[:at]))
        for order in permutations(names)
        for at, letter in enumerate(order)
    ]
    table = pa.table([*map(list, zip(*steps))], names=["filter_order", "step", "bit", "earlier"])
    orders = patterns.sparkSession.createDataFrame(table).withColumn("step", F.col("step").cast("int"))

    # What a filter removes depends on the set of filters before it, not on their order.
    pattern, earlier, bit = F.col("pattern"), F.col("earlier"), F.col("bit")
    states = (
        patterns.select("*", F.explode(F.array(*[F.lit(1 << k) for k in range(size)])).alias("bit"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit((1 << size) - 1))).alias("earlier"))
        .where(earlier.bitwiseAND(bit) == 0)
    )
    fails, gone = pattern.bitwiseAND(bit) != 0, pattern.bitwiseAND(earlier) != 0

    def total(counted: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(counted)).otherwise(0))

    effects = states.groupBy("part", "bit", "earlier").agg(
        total("docs", ~fails & ~gone).alias("kept"),
        total("docs", fails & ~gone).alias("removed"),
        total("docs", fails & gone).alias("redundant"),
        total("docs", pattern == bit).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"),
        total("toxic", fails & ~gone).alias("toxic_lost"),
    )
    # k filters before this one and the rest after it can each stand in any order.
    ways = F.array(*[F.lit(factorial(k) * factorial(size - 1 - k)) for k in range(size)])
    shapley = effects.groupBy("part", "bit").agg(F.sum(F.col("removed") * F.get(ways, F.bit_count("earlier"))).alias("shapley"))
    return effects.join(shapley, ["part", "bit"]).join(F.broadcast(orders), ["bit", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
