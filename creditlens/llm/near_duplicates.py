"""Groups of near-duplicate documents, by MinHash with tensored bands.

A document is the set of its 5-word shingles.  Two small collections of min-hash bands are
computed, and every pair of a band of the first with a band of the second forms the key of one
table: 8 + 8 bands of 3 min-hashes give 64 tables of 6 for an eighth of the hashing.  The lower
the similarity asked for, the more bands are used.  Documents that meet in no table are done.

The others are compared on their full sets.  Ordered from rare to frequent shingles, two sets
similar enough must share one of their first few, so only documents that do are compared: first
all with the most typical document of the place where they meet, then, once linked documents are
joined up, only those of different groups.  Groups of copies thus never expand into all pairs, and
two documents come up about once, however many shingles they share.
"""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.operators.components import connected_components
from creditlens.sources.storage import cut_lineage

SHINGLE_WORDS = 5
BAND_HASHES = 3
#: Largest share of the pairs just similar enough that may meet in no table.
MOST_MISSED = 0.001
#: Slots of the parity sketch of a set; each holds whether an odd number of shingles fall into it.
PARITY_BITS = 256

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None) -> np.ndarray:
    """Distinct 64-bit hashes of the 5-word shingles of a text, A-Z lower-cased, sorted.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(SHINGLE_WORDS, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ hashed[k : len(words) - width + 1 + k]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def bands_for(percent: int) -> int:
    """How many bands each collection needs for pairs with ``percent`` % of their union in common."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    differs = 1 - (percent / 100) ** BAND_HASHES
    return next(n for n in count(1) if 1 - (1 - differs**n) ** 2 <= MOST_MISSED)


def _band_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One hash per band: the min-hashes of its functions, combined."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 16384):
        scrambled = shingles[at : at + 16384, None] * factors
        least = np.minimum(least, (scrambled ^ (scrambled >> np.uint64(32))).min(axis=0))
    bands = np.zeros(len(factors) // BAND_HASHES, np.uint64)
    for column in least.reshape(-1, BAND_HASHES).T:
        bands = (bands ^ column) * _MIX
        bands ^= bands >> np.uint64(31)
    return bands


def _profile(text: Column, n_bands: int) -> Column:
    """Number of shingles, a digest of the set, and its bands: ``n_bands`` of each collection."""

    @F.pandas_udf(T.StructType().add("n", T.LongType()).add("set_id", T.BinaryType()).add("bands", T.ArrayType(T.LongType())))
    def profile(texts: pd.Series) -> pd.DataFrame:
        factors = np.random.default_rng(11).integers(0, 2**63, 2 * n_bands * BAND_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
        rows = []
        for text in texts:
            s = shingle_hashes(text)
            bands = _band_keys(s, factors).view(np.int64) if len(s) else None
            rows.append((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), bands))
        return pd.DataFrame(rows, columns=["n", "set_id", "bands"])

    return profile(text)


@F.pandas_udf(T.StructType().add("shingles", T.ArrayType(T.LongType())).add("parity", T.ArrayType(T.LongType())))
def _full_sets(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        s = shingle_hashes(text)
        odd = (np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1).astype(np.uint8)
        rows.append((s.view(np.int64), np.packbits(odd).view(np.int64)))
    return pd.DataFrame(rows, columns=["shingles", "parity"])


def _meeting_in_a_table(sets: DataFrame, n_bands: int) -> DataFrame:
    """Ids of the sets that share the key of at least one table with another set.

    Sets with the same key have both of its bands in common, so only bands of several sets are paired.
    """
    bands = sets.select("id", F.posexplode("bands").alias("at", "band")).select("id", "at", F.xxhash64("at", "band").alias("band"))
    common = bands.groupBy("band").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("band")
    left, right = [F.collect_list(F.when(side, F.col("band"))) for side in (F.col("at") < n_bands, F.col("at") >= n_bands)]
    paired = bands.join(common, "band").groupBy("id").agg(left.alias("left"), right.alias("right"))
    keys = F.flatten(F.transform("left", lambda a: F.transform("right", lambda b: F.xxhash64(a, b))))
    keyed = paired.select("id", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("key")
    return keyed.join(shared, "key").select("id").distinct()


def sift(rows: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among ``ids`` (one column), and those whose key surely is not.

    Every task gets a sketch of the ids, of at most 2^24 bits however many there are, so no row is
    shuffled.  The first part holds all rows with one of the ids and, unless these are very many, few others.
    """

    def place(column: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(column)
        return F.shiftrightunsigned(hashed, 46), hashed.bitwiseAND(F.lit(63)).cast("int")

    word, bit = place(F.col(ids.columns[0]))
    marked = ids.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
    sketch = F.broadcast(marked.groupBy("word").agg(F.bit_or("bit").alias("bits"))).alias("sketch")
    word, bit = place(F.col(f"rows.`{key}`"))
    found = (word == F.col("sketch.word")) & (F.getbit("sketch.bits", bit) == 1)
    return rows.alias("rows").join(sketch, found, "left_semi"), rows.alias("rows").join(sketch, found, "left_anti")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")
    )


def _can_be_similar(a: Column, b: Column, percent: int) -> Column:
    """False only for sets that cannot be similar enough, seen without their shingles.

    Two sets have at most as much in common as either shares with any set, and differ in at least
    as many shingles as their parity sketches differ in slots.
    """
    sizes, common = a["n"] + b["n"], F.least(a["shared"], b["shared"])
    differing = sum(F.bit_count(F.get(a["parity"], F.lit(i)).bitwiseXOR(F.get(b["parity"], F.lit(i)))) for i in range(PARITY_BITS // 64))
    return (100 * common >= percent * (sizes - common)) & (100 * (sizes - differing) >= percent * (sizes + differing))


def _around_typical_sets(meeting: DataFrame) -> DataFrame:
    """Who meets where: ``typical`` (the most typical set there), ``typical_size``, ``place``, ``id``, ``size``.

    Similar sets have many shingles in common and would meet at each.  Shingles with the same typical
    set are therefore one place (``place`` is null), unless its sets are so unlike that this gives more pairs.
    """
    strange = 1 - F.col("size.shared") / F.col("size.n")
    typical = meeting.groupBy("shingle").agg(F.min(F.struct(strange.alias("strange"), "id", "size")).alias("t"), F.count(F.lit(1)).alias("sets"))
    typical = typical.select("shingle", "sets", F.col("t.id").alias("typical"), F.col("t.size").alias("typical_size"))
    pairs = meeting.join(typical, "shingle").groupBy("typical").agg(
        F.sum("sets").alias("apart"), F.pow(F.approx_count_distinct("id"), F.lit(2)).alias("together")
    )
    place = F.when(F.col("together") > F.col("apart"), F.col("shingle")).alias("place")
    places = typical.join(pairs, "typical").select("shingle", "typical", "typical_size", place)
    return meeting.join(places, "shingle").select("typical", "typical_size", "place", "id", "size").distinct()


def _other_pairs(met: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different groups that meet and may be similar.

    At least one of the two is outside the group of the typical set, so that group is never paired with itself.
    """
    main = groups.select(F.col("id").alias("typical"), F.col("component").alias("main"))
    grouped = met.join(groups, "id", "left").join(main, "typical", "left").select(
        "typical", F.coalesce("place", F.lit(0)).alias("place"), "id", "size",
        F.coalesce("component", "id").alias("component"), F.coalesce("main", "typical").alias("main"),
    )
    other = grouped.select("typical", "place", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "component")])
    return (
        grouped.where("component <> main").join(other, ["typical", "place"])
        .where("component <> other_component and (other_component = main or id < other_id)")
        .where(_can_be_similar(F.col("size"), F.col("other_size"), percent))
        .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that join up all similar sets; ``sets`` has ``id``, ``shingles`` and ``parity``."""
    places = sets.select("id", F.explode("shingles").alias("shingle"))
    frequent = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    # Shingles of one set only come first in the order and can meet nothing; what is left of the
    # prefix after them is filled with the rarest shared ones.
    shared = places.join(frequent, "shingle").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared")
    ).join(sets.select("id", F.size("shingles").alias("n"), "parity"), "id")
    size = F.struct("n", F.size("shared").alias("shared"), "parity")
    prefix = F.size("shared") - F.ceil(F.col("n") * percent / 100) + 1
    meeting = cut_lineage(
        shared.where(prefix > 0)
        .select("id", size.alias("size"), F.explode(F.slice("shared", 1, prefix.cast("int"))).alias("s"))
        .select("id", "size", "s.shingle")
    )
    met = cut_lineage(_around_typical_sets(meeting))
    to_typical = (
        met.where((F.col("id") != F.col("typical")) & _can_be_similar(F.col("size"), F.col("typical_size"), percent))
        .select(F.least("id", "typical").alias("a"), F.greatest("id", "typical").alias("b")).distinct()
    )
    first = cut_lineage(_linked(to_typical, sets, percent))
    return first.union(_linked(_other_pairs(met, connected_components(first), percent).join(to_typical, ["a", "b"], "left_anti"), sets, percent))


def near_duplicate_groups(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: the key, ``n_shingles`` and ``component_id``.

    Documents are linked if their shingle sets have at least ``percent`` % of their union in
    common; ``component_id`` is the smallest key that links lead to.  A null text or one without
    words has no shingles and is linked with nothing.  Equal sets count as one until the end.
    Keys are numbers; rows that repeat a key are one document for the links.
    """
    n_bands = bands_for(percent)
    profiles = cut_lineage(
        docs.select(F.col(key).alias("id"), _profile(F.coalesce(F.col(text), F.lit("")), n_bands).alias("p")).select("id", "p.*")
    )
    filled = profiles.where("n > 0")
    sets = filled.groupBy("set_id").agg(F.min("id").alias("id"))
    first_rows = filled.join(sets, ["set_id", "id"]).dropDuplicates(["set_id"])
    meeting = cut_lineage(_meeting_in_a_table(first_rows, n_bands))
    texts, _ = sift(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "id", meeting)
    full = cut_lineage(
        texts.join(meeting, "id", "left_semi").dropDuplicates(["id"]).select("id", _full_sets("text").alias("s")).select("id", "s.*")
    )
    components = connected_components(_links(full, percent))
    of_set = sets.join(components, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    return profiles.join(of_set, "set_id", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
    )
