"""Licence notices in texts: a trained classifier, confirmed against the usual wordings.

A softmax regression over hashed words and word pairs gives every passage of a text the family of
its licence, or calls it unknown.  It learns from notices put together from the names and wordings
below, and from unlike texts: invented licences, mere mentions, and sentences that deny a licence.
What it calls a family is then compared with the wordings of that family only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"


@dataclass(frozen=True)
class Family:
    """Names as they stand in a notice, the words that must remain of them, and longer wordings."""

    names: tuple[str, ...]
    marks: tuple[str, ...]
    wordings: tuple[str, ...] = ()


FAMILIES = {
    "apache": Family(
        ("Apache License", "Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0"), ("apache",),
        ("you may not use this file except in compliance with the License. You may obtain a copy of the License at",),
    ),
    "mit": Family(
        ("MIT License", "MIT license", "MIT", "Expat License"), ("mit", "expat"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",),
    ),
    "bsd": Family(
        ("BSD License", "BSD-style license", "BSD 2-Clause License", "BSD-3-Clause", "3-clause BSD license"), ("bsd",),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    ),
    "isc": Family(
        ("ISC License", "ISC license", "ISC"), ("isc",),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    ),
    "gpl": Family(
        ("GNU General Public License", "GNU General Public License, version 3", "GPLv3", "GNU GPL", "GPL version 2", "GPL-3.0-or-later"),
        ("gnu general public license", "gpl", "gplv"),
        ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",),
    ),
    "lgpl": Family(
        ("GNU Lesser General Public License", "GNU LGPL", "LGPLv3", "LGPL-2.1-only", "LGPL-3.0-or-later", "LGPL"), ("gnu lesser general public license", "lgpl", "lgplv"),
        ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",),
    ),
    "agpl": Family(
        ("GNU Affero General Public License", "GNU AGPL", "AGPLv3", "AGPL-3.0-only", "AGPL-3.0-or-later", "AGPL"), ("gnu affero general public license", "agpl", "agplv"),
        ("you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",),
    ),
    "mpl": Family(("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0", "MPL 2.0"), ("mozilla public license", "mpl")),
    "epl": Family(("Eclipse Public License", "Eclipse Public License 2.0", "EPL-2.0", "EPL 2.0"), ("eclipse public license", "epl")),
    "creative_commons": Family(
        ("Creative Commons Attribution 4.0 International License", "Creative Commons license", "CC BY 4.0", "CC BY-NC 4.0", "CC-BY-SA-4.0", "CC0 1.0"),
        ("creative commons", "cc by", "cc"),
    ),
    "public_domain": Family(("Unlicense", "The Unlicense"), ("unlicense",), ("This is free and unencumbered software released into the public domain",)),
}
#: How a name becomes a notice, and the words of which one must stand at most ``_REACH`` words before it.
_GRANTS = (
    "Released under the {}.", "Licensed under the {}.", "Licensed under {}", "Distributed under {}.", "This work is licensed under a {}.",
    "This program is available under the terms of the {}.", "All texts here are under {}.", "SPDX-License-Identifier: {}", "You may use it under the {}.",
    "This Source Code Form is subject to the terms of the {}.", "Use of this source code is governed by a {} that can be found in the LICENSE file.",
)
_GRANTING, _REACH = frozenset(("under", "identifier", "governed", "terms")), 6
_DENYING = frozenset(("not", "no", "never", "nor", "neither", "without", "isn", "wasn", "aren", "cannot"))
#: Sentences that name licences and grant nothing.
_MENTIONS = (
    "This is not released under the {}.", "It is no longer licensed under the {}.", "The {} is popular among developers.", "She wrote a paper about the {}.",
    "Code under the {} cannot be used here.", "He compared the {} with others.",
)
#: Sentences that use the same words for other things.
_OTHER_USES = (
    "He lost his driving license and had to walk to work.", "The city gave the bar a license to sell wine.",
    "You need permission from your parents to go on the trip.", "The public was free to enter the general assembly.",
    "The copyright lawyer spoke about books and music for an hour.", "All rights reserved.",
    "The warranty covers parts and labour for two years.", "A new version of the software was released this week.",
    "The Apache people live in the southwest.", "She studied at MIT and works on source code.",
    "Fishing without a license is not permitted under the terms of the act.", "The mozilla and the gnu are animals in this work.",
    "The bridge was closed under the terms of the new contract.", "Er ging mit dem Hund unter der Brücke durch.",
)

#: Words that stand in any English text.
_COMMON = ("the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "with", "as", "this", "by")

_SLOTS = 1 << 13
#: Words of a passage, and how far the next one is moved on.
_PASSAGE, _STEP = 16, 4
#: Words that are scored at once.
_CHUNK = 1 << 16
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _hashed(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


#: Hashes of the words above, sorted; all other words are alike to the classifier.
_KNOWN = np.unique(_hashed(_words(" ".join((
    *(part for family in FAMILIES.values() for part in (*family.names, *family.wordings)), *_GRANTS, *_MENTIONS, *_OTHER_USES,
    "Proprietary General Software",
)))))


def _slots(words: list[str]) -> np.ndarray:
    """Two slots per word: of itself, and of it with the word before."""
    hashed = _hashed(words)
    hashed[_KNOWN[np.searchsorted(_KNOWN[:-1], hashed)] != hashed] = 0
    pairs = (np.append(np.uint64(0), hashed[:-1]) * _MIX) ^ hashed
    return np.stack([hashed >> np.uint64(40), (pairs * _MIX) >> np.uint64(40)]).astype(np.int64) % _SLOTS


@dataclass(frozen=True)
class LicenseModel:
    """Weights per family (the last one unknown) and slot, the constants, and the calibrating temperature."""

    families: tuple[str, ...]
    weights: np.ndarray
    constants: np.ndarray
    temperature: float

    def probabilities(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """First word of each passage, and its calibrated probability per family."""
        starts, chances = [], []
        for at in range(0, len(words), _CHUNK):
            part = words[at : at + _CHUNK + _PASSAGE]
            added = np.zeros((len(self.families), len(part) + 1))
            np.cumsum(self.weights[:, _slots(part)].sum(axis=1), axis=1, out=added[:, 1:])
            first = np.arange(0, min(_CHUNK, len(part)), _STEP)
            last = np.minimum(first + _PASSAGE, len(part))
            scores = ((added[:, last] - added[:, first]) / np.sqrt(2 * (last - first)) + self.constants[:, None]) / self.temperature
            starts.append(first + at)
            chances.append(_softmax(scores.T))
        return np.concatenate(starts), np.concatenate(chances)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def labelled_passages(seed: int, variations: int = 4) -> list[tuple[list[str], str]]:
    """Passages of notices and of unlike texts with their families, among invented words."""
    rng = np.random.default_rng(seed)

    def strange(n: int) -> list[str]:
        invented = ["".join(rng.choice(list("aeiourstnlmdpgkb"), rng.integers(2, 10))) for _ in range(n)]
        return [str(rng.choice(_COMMON)) if rng.random() < 0.4 else word for word in invented]

    def invented() -> str:
        kind = rng.choice(["License", "Public License", "Proprietary License", "General License", "Software License", "license 2.0", "-1.0"])
        return " ".join(strange(rng.integers(1, 3))).title() + f" {kind}"

    def among_others(sentence: str) -> list[str]:
        words = [w for w in _words(sentence) if rng.random() > 0.03]
        at = int(rng.integers(0, max(1, len(words) - _PASSAGE + 1)))
        words = words[at : at + _PASSAGE]
        before = int(rng.integers(0, _PASSAGE - len(words) + 1))
        return strange(before) + words + strange(int(rng.integers(0, _PASSAGE - len(words) - before + 1)))

    rows = []
    for _ in range(variations):
        for family, known in FAMILIES.items():
            rows += [(among_others(grant.format(name)), family) for name in known.names for grant in _GRANTS]
            rows += [(among_others(wording), family) for wording in known.wordings for _ in range(20)]
            rows += [(among_others(mention.format(name)), UNKNOWN) for name in known.names for mention in _MENTIONS]
        rows += [(among_others(grant.format(invented())), UNKNOWN) for grant in _GRANTS for _ in range(25)]
        rows += [(among_others(sentence), UNKNOWN) for sentence in _OTHER_USES for _ in range(8)]
        rows += [(strange(int(rng.integers(1, _PASSAGE + 1))), UNKNOWN) for _ in range(150)]
    return [(words, family) for words, family in rows if words]


def train_license_model(seed: int = 0, steps: int = 200) -> LicenseModel:
    """Fit the softmax regression, then its temperature on passages held out from the fit."""
    families = (*FAMILIES, UNKNOWN)

    def table(rows: list[tuple[list[str], str]]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((len(rows), _SLOTS), np.float32)
        for i, (words, _) in enumerate(rows):
            np.add.at(x[i], _slots(words).ravel(), 1 / np.sqrt(2 * len(words)))
        return x, np.eye(len(families), dtype=np.float32)[[families.index(f) for _, f in rows]]

    x, y = table(labelled_passages(seed))
    used = np.flatnonzero(x.any(axis=0))
    x = x[:, used]
    weights, constants = np.zeros((len(families), len(used)), np.float32), np.zeros(len(families), np.float32)
    squares = np.full_like(weights, 1e-6)
    for _ in range(steps):
        wrong = _softmax(x @ weights.T + constants) - y
        slope = wrong.T @ x / len(x) + 1e-5 * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
        constants -= wrong.mean(axis=0)
    held_x, held_y = table(labelled_passages(seed + 1, 1))
    scores = held_x[:, used] @ weights.T + constants
    loss = {t: -np.log(np.maximum((_softmax(scores / t) * held_y).sum(axis=1), 1e-12)).mean() for t in np.geomspace(0.2, 5, 30)}
    spread = np.zeros((len(families), _SLOTS), np.float32)
    spread[:, used] = weights
    return LicenseModel(families, spread, constants, float(min(loss, key=loss.get)))


def matching_notices(words: list[str], family: str, least_share: float) -> list[tuple[int, int, str, float]]:
    """Where the words hold a notice of the family: first and last word, the wording, and the share of it found.

    A name counts if it is whole, shortly after a word that grants, with no word that denies before.
    """
    found = []
    for wording in FAMILIES[family].wordings:
        own = _words(wording)
        blocks = [b for b in SequenceMatcher(None, own, words, autojunk=False).get_matching_blocks() if b.size > 1]
        share = sum(b.size for b in blocks) / len(own)
        if share >= least_share:
            found.append((blocks[0].b, blocks[-1].b + blocks[-1].size, wording, share))
    for mark in FAMILIES[family].marks:
        name = mark.split()
        for at in range(len(words) - len(name) + 1):
            if words[at : at + len(name)] == name:
                grant = next((i for i in range(at - 1, max(-1, at - _REACH - 1), -1) if words[i] in _GRANTING), None)
                if grant is not None and _DENYING.isdisjoint(words[max(0, grant - 4) : at]):
                    found.append((grant, at + len(name), f"{words[grant]} {mark}", 1.0))
    return found


def licenses_in_text(text: str, model: LicenseModel, least_probability: float = 0.6, least_share: float = 0.7) -> list[dict]:
    """The entries of ``find_licenses`` for one text."""
    words = _words(text)
    if not words:
        return []
    starts, chances = model.probabilities(words)
    best = chances.argmax(axis=1)
    sure = (best < len(FAMILIES)) & (chances.max(axis=1) >= least_probability)
    found = {}
    for start, family, chance in zip(starts[sure], best[sure], chances.max(axis=1)[sure]):
        # A longer wording may start before the passage or end after it.
        low = max(0, int(start) - _PASSAGE)
        for first, last, notice, share in matching_notices(words[low : start + 2 * _PASSAGE], model.families[family], least_share):
            span = (low + first, low + last, model.families[family], notice)
            found[span] = max(found.get(span, (0.0, 0.0)), (share, float(chance)))
    entries, taken = [], []
    # Of overlapping notices the one with most words found counts, then the one found most wholly.
    for (first, last, family, notice), (share, chance) in sorted(found.items(), key=lambda e: (-e[1][0] * len(_words(e[0][3])), -e[1][0], e[0])):
        if all(last <= a or first >= b for a, b in taken):
            taken.append((first, last))
            entries.append((first, {"family": family, "probability": chance, "notice": notice, "share": share}))
    if not entries:
        return []
    place = [m.start() for m in _WORD.finditer(text.lower())]
    return [{"line": text.lower().count("\n", 0, place[first]), **entry} for first, entry in sorted(entries, key=lambda e: e[0])]


def find_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_probability: float = 0.6, least_share: float = 0.7,
) -> DataFrame:
    """For each row: the key and ``licenses``, one entry per notice that grants a licence.

    An entry has the number of the ``line`` it starts on, from 0, ``family``, ``probability``, the
    closest known ``notice`` and ``share``, the part of its words found.  Null and empty texts have
    no entries.
    """
    model = train_license_model()
    entry = "struct<line:int,family:string,probability:double,notice:string,share:double>"

    @F.pandas_udf(f"array<{entry}>")
    def classify(documents: pd.Series) -> pd.Series:
        return documents.map(lambda t: licenses_in_text(t, model, least_probability, least_share))

    return docs.select(F.col(key), classify(F.coalesce(F.col(text), F.lit(""))).alias("licenses"))
