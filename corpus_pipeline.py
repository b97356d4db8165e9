"""From raw documents to packed training windows, one stored step after another."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import mixing, near_duplicates, packing, quality, secrets
from creditlens.llm.queries import source_weight, tokenizer_file
from creditlens.llm.text import WORD, let
from creditlens.sources.storage import cut_lineage, store_location
from creditlens.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the basic rules or that the weak-supervision model calls bad.

    Null and empty texts have no words and go.  Each row is judged by its own text, so repeated rows
    stay or go together.
    """
    signals = quality.quality_signals(F.col("text"))
    # The signals are worked out again for the decision: to store them with the texts would take more disk
    # than the documents themselves.
    votes = docs.select(signals.alias("s")).select(
        (~quality.fails_basic_rules(F.col("s"))).alias("undecided"), *[v.alias(r) for r, v in quality.rule_votes(F.col("s")).items()]
    )
    model = quality.fit_label_model(votes, votes.columns[1:])
    return docs.where(let(signals, lambda s: ~quality.fails_basic_rules(s) & (model.probability(quality.rule_votes(s)) >= 0.5)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its shingles or more.

    Documents without words are like no other and stay.  Of rows that repeat an id one stays.
    """
    groups = near_duplicates.near_duplicate_groups(docs, percent=80)
    by_id = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.bool_or(F.expr("doc_id = component_id")).alias("kept"))
    # Most documents come once and stay as they are: only the others are shuffled with their texts.
    others = cut_lineage(by_id.where("n > 1 or not kept").select("doc_id", "kept"))
    unclear, clear = near_duplicates.sift(docs.where("doc_id is not null"), "doc_id", others.select("doc_id"))
    dropped = others.where("not kept").select("doc_id")
    return clear.union(unclear.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(*docs.columns))


def _with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs``, which stands under the name ``d`` in a join, with another text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [(new[c] if c in new else F.col(f"d.`{c}`")).alias(c) for c in docs.columns]


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts; the documents stay, and those without text as they are."""
    found = secrets.secrets_by_document(secrets.find_secrets(docs)).alias("f")
    text, spans = F.col("d.text"), F.col("f.found")
    clean = F.when(spans.isNotNull(), secrets.mask_spans(text, spans)).otherwise(text)
    return docs.alias("d").join(found, F.col("d.doc_id") == F.col("f.doc_id"), "left").select(*_with_text(docs, clean))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, cut or drop documents so that the sources reach their weights.

    Documents without words add nothing to a mix and go.
    """
    sizes = docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("size"))
    taken = mixing.mix_sources(sizes, source_weight).where("taken > 0").select("doc_id", "size", "taken")
    whole = F.expr("taken div size").cast("int")
    part = (F.col("taken") % F.col("size")).cast("int")
    copies = F.concat(F.array_repeat(F.lit(-1), whole), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    picked = taken.select("doc_id", F.explode(copies).alias("n_taken")).alias("t")
    words = F.regexp_extract_all("d.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    text = F.when(F.col("t.n_taken") < 0, F.col("d.text")).otherwise(F.array_join(F.slice(words, 1, F.abs("t.n_taken")), ""))
    return docs.alias("d").join(picked, F.col("d.doc_id") == F.col("t.doc_id")).select(*_with_text(docs, text))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into windows of 4096 tokens; an empty text is an end mark only."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is stored and read again.

    Further columns of the documents, of any name, stay up to the last stage.  No documents give no windows.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(store_location(spark, data_dir, "corpus"), str(number))
        stage(spark, docs, data_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
