"""Borrowers behind several application IDs, found by what they have in common.

An application gives dates as days before its submission.  Seen as calendar dates, those of one person
agree however far apart the applications are.  Two loans are compared if they agree in two such dates,
and judged by all attributes together: agreement counts the more, the rarer it is by chance.  How
often chance alone agrees follows from the value counts of the whole book; how often one person's
applications agree is learnt from the compared pairs by expectation-maximisation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.bands import utc_date
from creditlens.operators.components import connected_components
from creditlens.sources.storage import cut_lineage

#: Dates of a person's life and the columns that count the days since.
PERSONAL_DATES = {"born": "Age_Days", "document_since": "ID_Days", "registered": "Registration_Days", "phone_since": "Phone_Change"}
#: Further attributes that rarely change between two applications.
PERSONAL_TRAITS = ("Client_Gender", "Population_Region_Relative", "Client_Education", "Client_Marital_Status")
#: Where more loans than this agree in some dates, only those that agree in a further date are compared.
CROWD = 50


def personal_traits(loans: DataFrame) -> DataFrame:
    """Per loan its ``ID`` and what is compared: the personal dates as day numbers, then the traits.

    Dates that fall on the application itself come from the form, not from the person, and count as missing.
    """
    day = F.unix_date(utc_date("applied_at"))
    return loans.select("ID", *[F.when(F.col(c) > 0, day - F.col(c)).alias(name) for name, c in PERSONAL_DATES.items()], *PERSONAL_TRAITS)


def _meeting_pairs(people: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Pairs of IDs ``a`` < ``b`` that agree in at least two of the dates.

    Every set of two or more dates makes a key.  A crowded key makes no pairs of its own, as its loans
    meet again under the keys with one date more.  Loans that agree in all dates are only paired
    with the smallest ID among them.  So each loan is in at most :data:`CROWD` pairs per key.

    The keys, many times as many as loans, are shuffled once; only those of two loans or more go further.
    """
    subsets = [s for k in range(2, len(dates) + 1) for s in combinations(dates, k)]
    known = {s: F.forall(F.array(*s), lambda v: v.isNotNull()) for s in subsets}
    keys = F.array(*[F.when(known[s], F.struct(F.lit(i).alias("kind"), F.xxhash64(F.lit(i), *s).alias("key"))) for i, s in enumerate(subsets)])
    keyed = people.select("ID", F.explode(keys).alias("k")).where("k IS NOT NULL").select("ID", "k.*")
    alike = Window.partitionBy("kind", "key")
    shared = cut_lineage(
        keyed.select("*", F.count(F.lit(1)).over(alike).alias("loans"), F.min("ID").over(alike).alias("first")).where("loans > 1")
    )
    few = shared.where(F.col("loans") <= CROWD).groupBy("kind", "key").agg(F.sort_array(F.collect_set("ID")).alias("ids"))
    pairs = few.select(F.posexplode("ids").alias("at", "a"), "ids").select("a", F.explode(F.slice("ids", F.col("at") + 2, CROWD)).alias("b"))
    crowds = shared.where((F.col("loans") > CROWD) & (F.col("kind") == len(subsets) - 1) & (F.col("ID") > F.col("first")))
    return pairs.union(crowds.select("first", "ID")).distinct()


@dataclass(frozen=True)
class MatchModel:
    """How likely each attribute agrees for one person (``same``) and by chance, and the share of pairs that match."""

    same: np.ndarray
    chance: np.ndarray
    prior: float

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Log odds before any comparison, and what each agreement and each difference adds."""
        return float(np.log(self.prior / (1 - self.prior))), np.log(self.same / self.chance), np.log((1 - self.same) / (1 - self.chance))

    def log_odds(self, agrees: Sequence[Column]) -> Column:
        """Log odds that a pair is one person; ``agrees`` are booleans, null where a value is missing."""
        start, yes, no = self.weights()
        parts = [F.when(a, float(y)).when(~a, float(n)).otherwise(0.0) for a, y, n in zip(agrees, yes, no)]
        return sum(parts, F.lit(start))


def fit_match_model(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, all_pairs: float, rounds: int = 200) -> MatchModel:
    """Learn from how many pairs show each pattern of agreement (1), difference (0) and missing values (-1).

    ``chance`` stays as given.  Pairs never compared agree in too little to match, but count among ``all_pairs``.
    """
    agrees, differs = (patterns == 1).astype(float), (patterns == 0).astype(float)
    same, matches = np.full(patterns.shape[1], 0.9), counts.sum() / 2
    model = MatchModel(same, chance, min(max(matches, 1e-3) / all_pairs, 0.5))
    for _ in range(rounds):
        start, yes, no = model.weights()
        weight = counts / (1 + np.exp(-np.clip(start + agrees @ yes + differs @ no, -500, 500)))
        # One agreement and one difference are taken as seen beforehand, so that no share becomes 0 or 1.
        same = (weight @ agrees + 1) / (weight @ (agrees + differs) + 2)
        after = MatchModel(same, chance, min(max(weight.sum(), 1e-3) / all_pairs, 0.5))
        if np.allclose(after.same, model.same, atol=1e-9) and np.isclose(after.prior, model.prior, rtol=1e-9):
            break
        model = after
    return model


def _chance_agreement(people: DataFrame, traits: Sequence[str]) -> np.ndarray:
    """Per attribute, the probability that two loans drawn at random have the same value."""
    cells = F.array(*[F.struct(F.lit(i).alias("trait"), F.col(t).cast("string").alias("value")) for i, t in enumerate(traits)])
    values = people.select(F.inline(cells)).where("value IS NOT NULL").groupBy("trait", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    met = {r[0]: r[1] for r in values.groupBy("trait").agg(F.sum(F.col("n") * F.col("n")) / F.pow(F.sum("n"), F.lit(2))).collect()}
    return np.clip([met.get(i, 0.5) for i in range(len(traits))], 1e-12, 1 - 1e-6)


def link_borrowers(loans: DataFrame, least_probability: float = 0.95) -> DataFrame:
    """Loans whose borrower holds others too: ``borrower_id``, ``ID``, ``loans`` and ``probability``.

    ``borrower_id`` is the borrower's smallest ID, ``loans`` how many they hold, and ``probability`` that of the
    surest link to another of them.  Loans that no link of ``least_probability`` reaches are left out.
    ``loans`` has one row per ID; missing values speak neither for nor against a link.
    """
    people = cut_lineage(personal_traits(loans))
    traits = people.columns[1:]
    left = people.select(F.col("ID").alias("a"), *[F.col(t).alias(f"{t}_a") for t in traits])
    right = people.select(F.col("ID").alias("b"), *[F.col(t).alias(f"{t}_b") for t in traits])
    compared = cut_lineage(
        _meeting_pairs(people, list(PERSONAL_DATES)).join(left, "a").join(right, "b")
        .select("a", "b", *[(F.col(f"{t}_a") == F.col(f"{t}_b")).alias(t) for t in traits])
    )
    # At most 3 to the power of the traits: each agrees, differs or is missing.
    seen = compared.groupBy(*[F.coalesce(F.col(t).cast("int"), F.lit(-1)).alias(t) for t in traits]).count().collect()
    n = people.count()
    found = np.array(seen, dtype=float).reshape(len(seen), len(traits) + 1)
    model = fit_match_model(found[:, :-1], found[:, -1], _chance_agreement(people, traits), max(n * (n - 1) / 2, 1.0))
    probability = 1 / (1 + F.exp(-model.log_odds([F.col(t) for t in traits])))
    links = cut_lineage(compared.select("a", "b", probability.alias("probability")).where(F.col("probability") >= least_probability))
    surest = links.select(F.explode(F.array("a", "b")).alias("id"), "probability").groupBy("id").agg(F.max("probability").alias("probability"))
    members = connected_components(links).join(surest, "id")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("loans"))
    return members.join(sizes, "component").select(F.col("component").alias("borrower_id"), F.col("id").alias("ID"), "loans", "probability")
