"""Document quality by weak supervision.

A dozen cheap rules look at each document.  Every rule votes "good", votes "bad" or abstains.
No rule decides alone: expectation-maximisation over the vote patterns of the whole corpus
estimates how often each rule votes each way on good and on bad documents, and a document is
judged by the resulting posterior probability of being good.

The fit reads only the number of documents per vote pattern.  There are at most 3 patterns to
the power of the number of rules, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.text import let, words
from creditlens.sources.storage import cut_lineage

GOOD, BAD, ABSTAIN = 1, 0, -1

#: Words in a window whose repetition counts as repeated text.
REPEAT_WINDOW = 8


_PLAIN = r"^\p{P}?[\p{L}\p{M}\p{N}'’.:/@_-]*[\p{L}\p{M}\p{N}]\p{P}?$"


def quality_signals(text: Column) -> Column:
    """A struct of the counts that the rules look at; all are 0 for a null or empty text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_lines`` and ``n_dup_lines`` (lines with a word; those equal to an earlier line),
    ``n_repeat_words`` (words inside 8-word windows found twice or more in the text),
    ``n_distinct_words``, ``n_upper`` (capital letters), ``n_plain_words`` (words of letters and
    digits with at most one punctuation mark at either end) and ``n_stops`` (words ending in
    ``.``, ``!`` or ``?``).
    """
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(found: Column) -> Column:
        joined, hashes = found["joined"], found["hashes"]
        return F.struct(
            *[
                count.cast("long").alias(name)
                for name, count in {
                    "n_words": F.size(hashes),
                    "word_chars": F.length(joined),
                    "n_symbols": F.regexp_count(joined, F.lit(r"[#*$%&|<>]")),
                    "n_lines": F.size(found["lines"]),
                    "n_dup_lines": F.size(found["lines"]) - F.size(F.array_distinct(found["lines"])),
                    "n_repeat_words": _words_in_repeats(hashes),
                    "n_distinct_words": F.size(F.array_distinct(hashes)),
                    "n_upper": F.regexp_count(joined, F.lit(r"\p{Lu}")),
                    "n_plain_words": F.size(F.filter(found["words"], lambda w: w.rlike(_PLAIN))),
                    "n_stops": F.size(F.filter(found["words"], lambda w: w.rlike(r"[.!?]$"))),
                }.items()
            ]
        )

    return let(
        words(body),
        lambda ws: let(
            F.struct(
                ws.alias("words"), F.transform(ws, lambda w: F.xxhash64(w)).alias("hashes"),
                F.array_join(ws, "").alias("joined"), lines.alias("lines"),
            ),
            counts,
        ),
    )


def _words_in_repeats(hashes: Column) -> Column:
    """Words covered by windows that occur more than once; overlaps count once.

    Texts without a repeated window, the usual case, are recognised by a hash set.  In the
    others, windows are sorted by hash to find equal neighbours, and their positions are merged.
    """
    windows = F.when(
        F.size(hashes) > REPEAT_WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(REPEAT_WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def repeated_places(keyed: Column) -> Column:
        def is_same(at: Column, other: Column) -> Column:
            return F.coalesce(F.get(keyed, at)["hash"] == F.get(keyed, other)["hash"], F.lit(False))

        same = F.filter(keyed, lambda x, at: is_same(at, at + 1) | (is_same(at, at - 1)))
        return F.sort_array(F.transform(same, lambda x: x["place"]))

    def covered(ws: Column) -> Column:
        keyed = F.sort_array(F.transform(ws, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.aggregate(
            let(keyed, repeated_places),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(
                (i + REPEAT_WINDOW).alias("end"),
                (acc["n"] + REPEAT_WINDOW - F.greatest(acc["end"] - i, F.lit(0))).alias("n"),
            ),
            lambda acc: acc["n"],
        )

    return let(windows, lambda ws: F.when(F.size(F.array_distinct(ws)) == F.size(ws), F.lit(0)).otherwise(covered(ws)))


def rule_votes(s: Column) -> dict[str, Column]:
    """One vote per rule on ``quality_signals``: 1 good, 0 bad, -1 abstain.

    Texts without words get only abstentions.
    """
    n, chars = s["n_words"], s["word_chars"]

    def vote(bad: Column, good: Column, applies: Column | None = None) -> Column:
        applies = n > 0 if applies is None else applies & (n > 0)
        return F.when(~applies, ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    return {
        "symbols": vote(s["n_symbols"] > 0.1 * n, s["n_symbols"] <= 0.01 * n),
        "repeats": vote(s["n_repeat_words"] > 0.3 * n, s["n_repeat_words"] <= 0.1 * n, n >= 2 * REPEAT_WINDOW),
        "lines": vote(s["n_dup_lines"] > 0.3 * s["n_lines"], s["n_dup_lines"] == 0, s["n_lines"] >= 3),
        "variety": vote(s["n_distinct_words"] < 0.2 * n, s["n_distinct_words"] > 0.4 * n, n >= 50),
        "capitals": vote(s["n_upper"] > 0.4 * chars, s["n_upper"] < 0.15 * chars),
        "plain_words": vote(s["n_plain_words"] < 0.6 * n, s["n_plain_words"] > 0.9 * n),
        "word_length": vote(~chars.between(3 * n, 12 * n), chars.between(4 * n, 8 * n)),
        "sentences": vote((s["n_stops"] > 0.6 * n) | (s["n_stops"] == 0), s["n_stops"].between(0.02 * n, 0.3 * n), n >= 50),
    }


def fails_basic_rules(s: Column) -> Column:
    """Too short to judge (under 20 words), or over 30% of the words in repeated windows."""
    return (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])


@dataclass(frozen=True)
class LabelModel:
    """Share of good documents and, per rule, how often its votes on good and on bad ones are "good"."""

    good_share: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def probability(self, votes: dict[str, Column]) -> Column:
        """Posterior probability that a document with these votes is good; abstentions say nothing."""
        weights = [math.log(self.good_share / (1 - self.good_share))]
        for rule in votes:
            good, bad = self.on_good[rule], self.on_bad[rule]
            weights += [0.0, math.log((1 - good) / (1 - bad)), math.log(good / bad)]  # by vote: -1, 0, 1
        # Read from one array, so that models with other numbers share their compiled code.
        table = F.array(*[F.lit(w) for w in weights])
        odds = F.get(table, F.lit(0))
        for i, vote in enumerate(votes.values()):
            odds = odds + F.get(table, 3 * i + 2 + vote)
        return 1 / (1 + F.exp(-odds))


#: Where the estimates start: most documents are good, and votes are right more often than wrong.
_START = {"share": 0.8, "on_good": 0.95, "on_bad": 0.5}


def fit_label_model(votes: DataFrame, rules: list[str], steps: int = 30, prior_votes: float = 10.0) -> LabelModel:
    """Expectation-maximisation over the vote columns ``rules`` of the rows with ``undecided``.

    ``prior_votes`` pseudo-documents per class hold each rule to its start.  They name the classes
    and keep an empty corpus well defined.  Documents that are rejected for other reasons should not be
    ``undecided``, or the model learns to tell those apart instead.
    """
    patterns = cut_lineage(votes.groupBy(*rules).agg(F.count_if("undecided").cast("double").alias("n")).coalesce(1))
    model = LabelModel(_START["share"], dict.fromkeys(rules, _START["on_good"]), dict.fromkeys(rules, _START["on_bad"]))
    for _ in range(steps):
        shares = patterns.withColumn("good", F.col("n") * model.probability({r: F.col(r) for r in rules}))
        shares = shares.withColumn("bad", F.col("n") - F.col("good"))
        sums = shares.agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad"),
            *[
                F.sum(F.when(F.col(r).isin(votes), F.col(c)).otherwise(0.0)).alias(f"{r}|{c}|{len(votes)}")
                for r in rules for c in ("good", "bad") for votes in ([GOOD], [GOOD, BAD])
            ],
        ).first().asDict()
        sums = {name: value or 0.0 for name, value in sums.items()}

        def rates(kind: str, start: float) -> dict[str, float]:
            return {
                r: (sums[f"{r}|{kind}|1"] + prior_votes * start) / (sums[f"{r}|{kind}|2"] + prior_votes) for r in rules
            }

        before, model = model, LabelModel(
            (sums["good"] + prior_votes * _START["share"]) / (sums["good"] + sums["bad"] + prior_votes),
            rates("good", _START["on_good"]), rates("bad", _START["on_bad"]),
        )
        if abs(before.good_share - model.good_share) < 1e-4:
            break
    return model
