"""The operators applied to the tables of a data folder.

Every query reads its whole table and returns one row per document, page, piece, conversation or
neighbour.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm import (
    chat,
    filter_audit,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    quality_classifier,
    secrets,
    sharding,
    url_rules,
)
from creditlens.llm.text import WORD
from creditlens.sources.storage import cut_lineage
from creditlens.sources.tables import read_table

#: Rules for hosts and paths; the longest that fits a URL decides.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
N_SHARDS = 40


def source_weight(position: int) -> float:
    """Sources in code-point order weigh 3, 1, 2, 3, 1, 2 and so on."""
    return (3.0, 1.0, 2.0)[position % 3]


def tokenizer_file() -> str:
    """The tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens, one row per piece, with its checksum."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, by source weight."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("size"))
    return mixing.mix_sources(sizes, source_weight).select("doc_id", "size", "source_size", "target", "taken")


def judged_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    signals = F.col("signals")
    votes = quality.rule_votes(signals)
    docs = read_table(spark, data_dir, "documents").select("doc_id", quality.quality_signals(F.col("text")).alias("signals"))
    judged = cut_lineage(
        docs.select("*", (~quality.fails_basic_rules(signals)).alias("undecided"), *[v.alias(r) for r, v in votes.items()])
    )
    good = quality.fit_label_model(judged, list(votes)).probability({r: F.col(r) for r in votes})
    return judged.select(
        "doc_id", *[f"signals.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~F.col("undecided")).alias("base_failed"), (F.col("undecided") & (good >= 0.5)).alias("kept"),
        good.alias("good_probability"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document out of 40, its place there, and its shard if there were 41."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), {s: 1.0 for s in range(N_SHARDS)}).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), {s: 1.0 for s in range(N_SHARDS + 1)}).alias("grown_shard"),
    )
    numbered = sharding.number_within_shards(docs, "shard", ["doc_id", "size", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def scanned_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.secrets_by_document(secrets.find_secrets(docs))
    spans = F.coalesce("found", F.array().cast(found.schema["found"].dataType))
    certain = F.filter(spans, lambda s: s["kind"].isin(*secrets.CERTAIN_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(places: Column) -> Column:
        return F.array_join(F.transform(places, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        *[count(kind) for kind in secrets.CERTAIN_KINDS],
        F.sha2(written(certain), 256).alias("base_sha256"), written(spans).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document; the smallest id of a group is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


@F.pandas_udf(
    T.StructType().add("n_turns", T.LongType()).add("turns_sha256", T.StringType()).add("loss_chars", T.LongType())
    .add("loss_sha256", T.StringType()).add("formatted_chars", T.LongType())
)
def _read_back(formatted: pd.Series, generated: pd.Series) -> pd.DataFrame:
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    rows = []
    for text, spans in zip(formatted, generated):
        turns = [f"{role}\n{said}\n" for role, said in chat.read_turns(text)]
        learnt = "".join(chat.unescape(text[s["start"] : s["end"]]) for s in spans)
        rows.append((len(turns), digest("".join(turns)), len(learnt), digest(learnt), len(text)))
    return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, described by what can be read back from the result."""
    formatted = chat.format_conversations(turns)
    return formatted.select("conv_id", _read_back("formatted", "generated").alias("r")).select("conv_id", "r.*")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices found in each document."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page; pages that no rule covers are allowed."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    judged = url_rules.match_url_rules(read_table(spark, data_dir, "pages"), rules, ["page_id"])
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove at each step of each of their 120 orders, per language."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return filter_audit.order_effects(
        filter_audit.failure_patterns(docs, filter_audit.text_failures("text"), labels, copies_bit=16), "ABCDE"
    )


#: Ids are dealt into so many folds; documents of the first are never trained on.
FOLDS = 5


def classified_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, from a model trained on four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = quality_classifier.train_quality_classifier(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
