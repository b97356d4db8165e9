"""Each stage of the corpus pipeline on odd documents, and the whole of it on none."""

from __future__ import annotations

import os
import random
import string

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Further columns whose names the stages use for themselves.
CLASHING = "found string, n_taken int, doc string, s int, taken long, size long, component_id long, undecided int"


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up documents; the key in the first is invented.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=80)) + "." for _ in range(40)]
    texts[0] += " password = hunter2hunter2"
    texts += [None, "", "word", texts[1], "### " * 50, " ".join(rng.choices(words, k=30_000))]
    rows = [(i, t, "en", [None, "a", "b"][i % 3], len(t or ""), "x", 1, "x", 1, 1, 1, 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], f"{COLUMNS}, {CLASHING}")


def _run(stage, spark, docs) -> list:
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    return kept.collect()


def test_bad_documents_go(spark, documents):
    kept = _run(corpus_pipeline.keep_good, spark, documents)
    ids = sorted(r["doc_id"] for r in kept)
    assert ids[:2] == [0, 0] and {40, 41, 42, 44}.isdisjoint(ids) and len(ids) > 35
    assert {tuple(r) for r in kept} <= {tuple(r) for r in documents.collect()}


def test_copies_go(spark, documents):
    kept = [r["doc_id"] for r in _run(corpus_pipeline.drop_near_duplicates, spark, documents)]
    assert sorted(kept) == [i for i in range(46) if i != 43]


def test_only_texts_that_may_be_copies_are_shuffled(spark):
    # Made-up texts of random letters, which hardly compress.
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices(string.ascii_letters, k=7)) for _ in range(2000)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate([*texts, texts[0]])], COLUMNS)
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = set(disk.getAllFiles().mkString("\n").split("\n"))
    assert len(corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == 300
    written = set(disk.getAllFiles().mkString("\n").split("\n")) - before
    assert sum(os.path.getsize(f) for f in written if os.path.exists(f)) < sum(map(len, texts)) / 4


def test_secrets_are_masked_and_nothing_else(spark, documents):
    before = {r["doc_id"]: r for r in documents.collect()}
    for r in _run(corpus_pipeline.mask_secrets, spark, documents.dropDuplicates(["doc_id"])):
        text = before[r["doc_id"]]["text"]
        expected = text.split("password")[0] + "[secret]" if r["doc_id"] == 0 else text
        assert r["text"] == expected and r["n_chars"] == (None if text is None else len(expected))


def test_mixed_texts_are_whole_or_cut_at_a_word(spark, documents):
    before = {r["doc_id"]: r["text"] for r in documents.collect()}
    mixed = _run(corpus_pipeline.mix_sources, spark, documents.dropDuplicates(["doc_id"]))
    assert {40, 41}.isdisjoint(r["doc_id"] for r in mixed)
    for r in mixed:
        text = before[r["doc_id"]]
        assert text.startswith(r["text"]) and (text + " ")[len(r["text"])] == " " and r["n_chars"] == len(r["text"])
    words = sum(len((t or "").split()) for t in before.values())
    assert abs(sum(len(r["text"].split()) for r in mixed) - 1.5 * words) < 0.05 * words


def test_windows_hold_every_document(spark, documents):
    pieces = corpus_pipeline.pack(spark, documents, "").collect()
    assert {r["doc_id"] for r in pieces} == set(range(46))


def test_no_documents_give_no_windows(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
