"""The filter audit, the quality classifier and the conversation trie against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm import conversation_trie, filter_audit, quality_classifier

DOCS = "doc_id long, text string, lang string, n string, pattern string"
LABELS = "doc_id long, quality int, toxic int, part string"


def _fails(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text))
    return "".join(name for name, failed in zip("ABCD", rules) if failed)


@pytest.fixture(scope="module")
def audited(spark):
    # Made-up documents; columns n and pattern only share names with what the audit counts.
    rng = random.Random(4)
    many = [" ".join(rng.choice(["one", "Two", "THREE", "a$b", str(i)]) for i in range(rng.choice([3, 150, 260]))) for _ in range(60)]
    texts = [None, "", "", "\xa0 é", *many, *[many[0]] * 40]
    docs = [(i, text, [None, "", "xx", "yy"][i % 4]) for i, text in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 130, 2)]
    found = filter_audit.order_effects(
        filter_audit.failure_patterns(
            spark.createDataFrame([(*d, "", "") for d in docs], DOCS), filter_audit.text_failures("text"),
            spark.createDataFrame([(*row, "") for row in labels], LABELS), copies_bit=16,
        ),
        "ABCDE",
    )
    return docs, {i: (q == 1, t == 1) for i, q, t in labels}, found.collect()


def test_every_order_of_the_filters_is_counted(audited):
    docs, labels, found = audited
    seen, failures = set(), []
    for i, text, part in docs:
        failures.append((part or "", _fails(text or "") + "E" * ((text or "") in seen), *labels.get(i, (False, False))))
        seen.add(text or "")
    expected, shapley = {}, Counter()
    for part in {f[0] for f in failures}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in failures if f[0] == part]
            total = len(left)
            for step, name in enumerate(order, 1):
                out = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                failing = [f for f in failures if f[0] == part and name in f[1]]
                only = sum(f[1] == name for f in failing)
                expected[part, order, step] = (len(left), len(out), len(failing) - len(out), only, sum(f[2] for f in out), sum(f[3] for f in out))
                shapley[part, name] += len(out)
            assert total == len(left) + sum(expected[part, order, k][1] for k in range(1, 6))
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found}
    assert got == {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in expected.items()}


def test_repeated_and_missing_ids_are_counted(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (1, "a"), (1, "a"), (2, "a")], "doc_id long, text string").withColumn("lang", F.lit("x"))
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.failure_patterns(docs, filter_audit.text_failures("text"), labels, copies_bit=16).collect()
    assert {tuple(r) for r in rows} == {("x", 1, 4, 2, 0), ("x", 17, 1, 0, 0)}


def test_empty_tables_have_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    patterns = filter_audit.failure_patterns(docs, filter_audit.text_failures("text"), spark.createDataFrame([], LABELS), copies_bit=16)
    assert filter_audit.order_effects(patterns, "ABCDE").collect() == []


def test_classifier_tells_unseen_texts_apart(spark):
    # Made-up texts: good ones are plain words, bad ones have marks stuck to every word or repeat one word.
    rng = random.Random(5)

    def text(good: bool) -> str:
        words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 80))]
        return " ".join(words if good else [w + "%%" for w in words] if rng.random() < 0.5 else [words[0]] * len(words))

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    odd = [(1000, None, None), (1001, "", None), (1002, " \n", None), (1003, "word " * 200_000, None), (None, "no id", None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, label int")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", F.col("label").alias("quality"))
    model = quality_classifier.train_quality_classifier(docs.drop("label"), labels.union(labels))
    scores = {r[0]: r[1] for r in docs.select("doc_id", model.score(F.col("text"))).collect()}
    held_out = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows if i % 2]
    assert np.mean(held_out) > 0.97
    assert scores[1000] == scores[1001] == scores[1002] and all(0 <= s <= 1 for s in scores.values())
    again = quality_classifier.train_quality_classifier(docs.repartition(5), labels)
    assert np.array_equal(model.weights, again.weights)


def test_classifier_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = quality_classifier.train_quality_classifier(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(model.score(F.col("text"))).first()[0] == 0.5


def test_online_learning_matches_the_written_out_formula():
    # The same update written for one weight at a time.
    model = quality_classifier.FollowTheLeader(rate=0.5, smooth=1.0, lasso=0.01, ridge=0.1)
    z, n = defaultdict(float), defaultdict(float)

    def weight(i: int) -> float:
        return 0.0 if abs(z[i]) <= 0.01 else -(z[i] - np.sign(z[i]) * 0.01) / ((1 + n[i] ** 0.5) / 0.5 + 0.1)

    rng = np.random.default_rng(0)
    for _ in range(200):
        places, values, label = rng.choice(20, 5, replace=False), rng.random(5), int(rng.integers(2))
        model.learn(places, values, label)
        weights = [weight(i) for i in places]
        p = 1 / (1 + np.exp(-np.dot(weights, values)))
        for i, x, w in zip(places, values, weights):
            g = (p - label) * x
            z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / 0.5 * w
            n[i] += g * g
    assert np.allclose(model.weights()[:20], [weight(i) for i in range(20)])


def _openings(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + (len(members[p]) - 1) * (len(p[-1][1]) if p else 0)
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, sorted(i for i in m if len(conversations[i]) == len(p)))).encode()).hexdigest())
        for p, m in members.items()
    )


@pytest.mark.parametrize("batch", [3, 10_000])
def test_trie_equals_all_openings_counted_one_by_one(spark, batch):
    # Made-up conversations: few different turns, so that openings are shared, cut and continued;
    # a third of all are the same, one is very long, and 300 differ in their first turn.
    rng = random.Random(6)
    said = [("user", "hi"), ("assistant", "hi"), ("user", "é" * 9), ("", ""), ("a:b", "c"), ("a", "b:c")]
    conversations = {i: rng.choices(said, k=rng.randint(1, 5)) for i in range(200)}
    conversations |= {i: said[:3] for i in range(200, 400)} | {i: [("user", str(i))] for i in range(400, 700)} | {-3: said * 150}
    rows = [(i, t, r or None, x or None, "") for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = conversation_trie.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string"))
    empty = turns.limit(1).select(F.lit(9000).cast("long").alias("conv_id"), F.slice("turns", 1, 0).alias("turns"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = conversation_trie.opening_trie(turns.unionByName(empty).repartition(4)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == _openings({**conversations, 9000: []})


def test_turns_without_numbers_come_first_and_repeats_stay(spark):
    rows = [(1, 1, "b", "x"), (1, None, "a", "first"), (1, 1, "b", "x"), (2, None, "a", "first")]
    turns = conversation_trie.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {(r["conv_id"], r["depth"], r["n_convs"]) for r in conversation_trie.opening_trie(turns).collect()}
    assert found == {(1, 0, 2), (1, 1, 2), (1, 2, 1), (1, 3, 1)}


def test_no_conversations_make_no_trie(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.opening_trie(conversation_trie.ordered_turns(turns)).collect() == []
