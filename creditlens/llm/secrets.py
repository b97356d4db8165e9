"""Secrets in texts, told apart from copied examples by who owns them.

Patterns find assigned passwords and tokens, cloud access keys, long hex strings and, more loosely,
any long mixed string.  A published example key is copied all over a corpus; a real credential
stays with its owner.  So the hash of every found value is counted over the whole corpus: in how
many repositories and with how many owners it occurs.  Loose finds are reported only if they
belong to few of both and do not read like words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.text import let
from creditlens.sources.storage import cut_lineage

_ASSIGNED = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Kind, pattern, the group that holds the value, and the least length of the value.
_PATTERNS = (
    ("assign", _ASSIGNED, 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("mixed", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{24,}", 0, 24),
)
KINDS = tuple(kind for kind, *_ in _PATTERNS)
#: What words in names and addresses look like, and the share of a loose find that they may take up.
_WORD_LIKE, _MOST_WORDS = r"[A-Z]?[a-z]{3,}|[A-Z]{4,}", 0.45
#: These kinds are always reported, whoever owns the value.
CERTAIN_KINDS = KINDS[:3]

_SPANS = "array<struct<rank:int,start:int,end:int,value:string>>"


def _spans(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Matches of one pattern with their place, from the matched strings and the text between them."""
    none = F.array().cast(_SPANS)

    def place(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))

        def add(acc: Column, m: Column) -> Column:
            start = acc["at"] + F.length(m["gap"])
            end = start + F.length(m["match"])
            value = F.regexp_extract(m["match"], pattern, group) if group else m["match"]
            span = F.struct(F.lit(rank).alias("rank"), start.alias("start"), end.alias("end"), value.alias("value"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        return F.aggregate(
            F.arrays_zip(matches.alias("match"), gaps.alias("gap")),
            F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda acc: acc["spans"],
        )

    placed = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
    return F.when(text.rlike(pattern), F.filter(placed, lambda s: F.length(s["value"]) >= least)).otherwise(none)


def _looks_random(value: Column) -> Column:
    """Whether little of a string is made of word-like runs of letters."""
    return F.length(F.regexp_replace(value, _WORD_LIKE, "")) > (1 - _MOST_WORDS) * F.length(value)


def find_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", repository: str | None = None, owner: str = "source",
    most_owners: int = 2, most_repositories: int = 50,
) -> DataFrame:
    """All secrets of the corpus, one row per place.

    Columns: the key, ``kind``, ``start`` and ``end`` (code points, end exclusive), ``value_hash``,
    ``repositories`` and ``owners`` (how many distinct ones hold the value) and ``owned`` (at most
    ``most_owners`` and ``most_repositories``).  Without a column for repositories, each text is one, so
    copies of a document do not turn its credentials into examples.  A null owner or repository
    counts as one of its own.  Places of the
    loose kind are left out where widely copied, or where they overlap a certain one.  Repeated
    rows of a document count once.  A null text holds nothing.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    by_kind = [_spans(body, rank, *rest) for rank, (_, *rest) in enumerate(_PATTERNS)]
    certain, loose = F.concat(*by_kind[:-1]), F.filter(by_kind[-1], lambda s: _looks_random(s["value"]))
    read = docs.select(
        F.col(key).alias("key"), (F.col(repository) if repository else F.xxhash64(body)).alias("repository"), F.col(owner).alias("owner"),
        certain.alias("certain"), loose.alias("loose"),
    )
    apart = F.filter("loose", lambda s: ~F.exists("certain", lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"])))
    places = cut_lineage(
        read.select("key", "repository", "owner", F.explode(F.concat("certain", apart)).alias("s")).select(
            "key", "repository", "owner", "s.rank", "s.start", "s.end", F.sha2("s.value", 256).alias("value_hash")
        )
    )
    repositories = (
        places.select("value_hash", "repository").distinct().groupBy("value_hash").agg(F.count(F.lit(1)).alias("repositories"))
    )
    owners = places.select("value_hash", "owner").distinct().groupBy("value_hash").agg(F.count(F.lit(1)).alias("owners"))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return (
        places.select("key", "rank", "start", "end", "value_hash").distinct()
        .join(repositories, "value_hash").join(owners, "value_hash")
        .withColumn("owned", (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories))
        .where((F.col("rank") < len(CERTAIN_KINDS)) | F.col("owned"))
        .select(
            F.col("key").alias(key), F.get(kinds, F.col("rank")).alias("kind"), "start", "end", "value_hash",
            "repositories", "owners", "owned",
        )
    )


def secrets_by_document(secrets: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document with secrets: ``found``, sorted by start, then kind in its usual order."""
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    return secrets.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("found"))


def mask_spans(text: Column, found: Column, mask: str = "[secret]") -> Column:
    """The text with each span of ``found`` (sorted by start) replaced; overlapping spans share a mask."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        found, start,
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
            .otherwise(acc["out"]).alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
