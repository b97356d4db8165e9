"""Source mix, shards, chat templates, neighbours and URL rules on small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from creditlens.llm import chat, mixing, neighbours, sharding, url_rules
from pyspark.sql import functions as F


def test_seats_follow_the_highest_quotients():
    votes, most = [53.0, 24.0, 23.0, 0.5, 24.0], [100, 100, 3, 100, 100]
    for seats in range(40):
        given = [0] * len(votes)
        for _ in range(seats):
            i = max((k for k in range(len(votes)) if given[k] < most[k]), key=lambda k: (votes[k] / (2 * given[k] + 1), -k))
            given[i] += 1
        assert mixing.sainte_lague(votes, seats, most) == given
    assert mixing.sainte_lague([], 5, []) == [] and mixing.sainte_lague([0.0], 5, [3]) == [0]


def test_targets_stop_at_twice_the_size():
    assert mixing.capped_targets([10, 100, 0], [3.0, 1.0, 1.0], 165.0, 2.0) == [20.0, 145.0, 0.0]


def test_mix_reaches_its_targets_again_and_again(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 4}", (i * 37) % 500) for i in range(400)] + [(1000, "empty", None)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(sizes, lambda i: i + 1.0, shard_words=5000).collect()
    assert sorted(mixed) == sorted(mixing.mix_sources(sizes.repartition(5), lambda i: i + 1.0, shard_words=5000).collect())
    assert len(mixed) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in mixed)
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 10 * mixing.BLOCK_WORDS
    assert mixing.mix_sources(sizes.where("doc_id < 0"), lambda i: 1.0).count() == 0


def test_small_sources_come_near_their_targets(spark):
    # One source of 100,000 words and forty of 1 to 40 words each.
    rows = [(0, "big", 100_000)] + [(n, f"s{n:02}", n) for n in range(1, 41)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), lambda i: 3.0 - i % 3).collect()
    assert len(mixed) == 41
    for r in mixed:
        assert abs(r["taken"] - r["target"]) <= max(1, 0.04 * r["target"]) and r["taken"] <= 2 * r["size"]


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20000).withColumn("key", F.when(F.col("id") > 0, F.col("id")))
    old, new = {0: 1.0, 1: 1.0, 2: 2.0}, {0: 1.0, 1: 1.0, 2: 2.0, 3: 1.0}
    both = rows.select("id", sharding.rendezvous_shard(F.col("key"), old).alias("a"), sharding.rendezvous_shard(F.col("key"), new).alias("b"))
    assert both.where("a <> b and b <> 3").count() == 0
    counts = {r.a: r["count"] for r in both.groupBy("a").count().collect()}
    assert math.isclose(counts[2] / 20000, 0.5, abs_tol=0.02)
    slots = sharding.number_within_shards(both, "a", ["id"], rows_per_task=1000).groupBy("a").agg(F.sort_array(F.collect_list("slot")).alias("s"))
    assert all(r.s == list(range(counts[r.a])) for r in slots.collect())


# Made-up turns with control strings of this and other formats.
TURNS = [
    (1, 1, "assistant", "<|end|> \\<|x <\\|text|>"), (1, 0, "user", "</turn> <|start|>"), (1, 2, "assistant", "x <"),
    (2, None, None, None), (2, 3, "assistant", ""), (2, 3, "assistant", ""), (3, 0, "a\nb<|text|>", "{{ turn }} {% if %}"),
]


def test_conversations_read_back_as_they_were(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    for conv in (1, 2, 3):
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in TURNS if c == conv))
        assert chat.read_turns(rows[conv].formatted) == [(r, x) for *_, r, x in own]
        learnt = [chat.unescape(rows[conv].formatted[s.start : s.end]) for s in rows[conv].generated]
        assert learnt == [x for *_, r, x in own if r == "assistant"]


def test_templates_fold_constants_and_refuse_what_they_do_not_know():
    folded = chat.fold(chat.parse("a{{ 'b' ~ 'c' | upper }}{% if 'x' == 'x' and not false %}d{% else %}{{ e }}{% endif %}"))
    assert folded == (chat.Constant("abCd"),)
    for bad in ("{{ f(x) }}", "{{ x.__class__ | eval }}", "{% import os %}", "{% if x %}", "{{ 'a' 'b' }}"):
        with pytest.raises(ValueError):
            chat.compile_template(bad)
    assert chat.compile_template("{{ x.__class__ }}")({"x": "text"}).text == ""


def test_neighbours_match_all_distances(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.standard_normal(8).tolist(), 0) for i in range(300)]
    vectors += [(300 + i, vectors[7][1], 0) for i in range(15)]
    odd = [(900, None, 0), (901, [0.0] * 8, 0), (902, [1.0, None] * 4, 0), (903, [float("nan")] * 8, 0), (904, [1.0], 0), (905, [], 0)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, rank int")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 50 = 0 or vec_id > 899"), k=10, block_rows=100, query_rows=3)
    x, hits, total = np.array([v for _, v, _ in vectors]), 0, 0
    by_query: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(by_query) == {0, 50, 100, 150, 200, 250, 300}
    for q, near in by_query.items():
        away = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(len(x)), away)) if i != q][:10]
        hits, total = hits + len(set(best) & {i for i, _ in near}), total + 10
        assert all(math.isclose(score, away[i]) for i, score in near)
    assert hits >= 0.95 * total
    assert [i for i, _ in by_query[300]] == [7, *range(301, 310)]


def test_url_rules_match_a_plain_search(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en", "block"), ("example.com", "/en/us/", "allow"), ("www.example.com", "/en/", "allow"), ("net", "", "block")]
    urls = [
        "http://example.com/en/us/x?y", "https://WWW.example.com/en/", "http://a.b.example.com/english#z", "http://example.com",
        "http://badexample.com/en/", "ftp://x.net", "http://net/", "no url", None, "", "http:///en/", "http://example.com./en/", "://com/://net/",
        "http://" + "a." * 20_000 + "example.com/en/us/", "http://" + "." * 20_000, "http://net/" + "y/" * 20_000,
    ]
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls + urls[:2])] + [(0, urls[0], 0)], "page_id long, url string, salt int")
    rows = url_rules.match_url_rules(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), ["page_id"]).collect()
    assert len(rows) == len(urls) + 3
    for r in rows:
        rest = r.url.partition("://")[2] if r.url and "://" in r.url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].partition("#")[0].partition("?")[0]
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, None)), r.url


def test_urls_without_rules_or_rows_are_left_alone(spark):
    no_rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://example.com/")], "page_id long, url string")
    assert [tuple(r) for r in url_rules.match_url_rules(pages, no_rules, ["page_id"]).collect()] == [(1, "http://example.com/", "example.com", "/", None, None)]
    rules = spark.createDataFrame([("com", "/", "allow")], no_rules.schema)
    assert url_rules.match_url_rules(pages.limit(0), rules, ["page_id"]).isEmpty()
