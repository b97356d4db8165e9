"""Packing tokenised documents into fixed windows by the sum-of-squares rule.

A document fills whole windows first.  What is left of it goes into a partly filled window: the
packer tracks how many windows stand at each fill level and puts the piece where the sum of the
squared counts becomes smallest, which keeps many different gaps open.  At the end of a batch the
remaining gaps are closed by cutting the pieces of the emptiest windows, and one partly filled
window is carried on, so each task pads a single window.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CAPITAL_BEFORE_MARK = re.compile(rb"[A-Z](?=[\x80-\xff])")
_SENTENCE_MARK = re.compile(rb"([.,])(?=[ \n])(?<=[a-z].)")


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of words seen before.

    It gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` for tokenizers that
    ignore case and white space and never join letters with punctuation.  At most about
    ``remembered`` words are kept.
    """

    def __init__(self, definition: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self._places: dict[bytes, int] = {}
        self._starts, self._ids = [np.zeros(1, np.int64)], [np.zeros(0, np.uint32)]

    @staticmethod
    def _words(text: str) -> list[bytes]:
        raw = text.encode("utf-8")
        if b"<|" not in raw:  # there, capitals can keep a string from being a special token
            lowered = raw.lower()
            if not text.isascii():
                # A small letter may combine with a mark that its capital does not combine with, so
                # the tokenizer has to see the capital.
                kept = bytearray(lowered)
                for capital in _CAPITAL_BEFORE_MARK.finditer(raw):
                    kept[capital.start()] = raw[capital.start()]
                lowered = bytes(kept)
            raw = lowered
        return _SENTENCE_MARK.sub(rb" \1", raw).split()

    def _learn(self, words: list[bytes]) -> None:
        text = b"\n".join(words).decode("utf-8")
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        word_ends = np.cumsum([len(w) + 1 for w in text.split("\n")])
        first_chars = np.fromiter((a for a, _ in encoded.offsets), np.int64, len(encoded.ids))
        counts = np.bincount(np.searchsorted(word_ends, first_chars, side="right"), minlength=len(words))
        self._places.update(zip(words, range(len(self._places), len(self._places) + len(words))))
        self._starts.append(self._starts[-1][-1] + np.cumsum(counts))
        self._ids.append(np.asarray(encoded.ids, np.uint32))

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers, followed by ``end_id``."""
        if len(self._places) > self._remembered:
            self._forget()
        split = [self._words(t) for t in texts]
        new = list(set().union(*split).difference(self._places))
        for i in range(0, len(new), 1000):
            self._learn(new[i : i + 1000])
        self._starts, self._ids = [np.concatenate(self._starts)], [np.concatenate(self._ids)]
        bounds, ids, place = self._starts[0], self._ids[0], self._places.__getitem__
        out = []
        for ws in split:
            at = np.array(list(map(place, ws)), np.int64)
            starts = bounds[at]
            lengths = bounds[at + 1] - starts
            ends = np.cumsum(lengths)
            size = int(ends[-1]) if len(ws) else 0
            own = np.full(size + 1, end_id, np.uint32)
            own[:size] = ids[np.repeat(starts - ends + lengths, lengths) + np.arange(size)]
            out.append(own)
        return out


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process.  Spark runs one task after another in it, so they share what it remembers."""
    return WordTokenizer(definition)


def pack_pieces(pieces: list[tuple], window: int) -> tuple[list[list[tuple]], list[tuple]]:
    """Pack pieces ``(ids, start, *rest)`` into windows; returns full windows and what is left.

    The pieces left over, under one window in all, are for the next batch.  Pieces may be cut;
    ``start`` then moves on by the length of the part before.
    """

    def cut(piece: tuple, at: int) -> tuple[tuple, tuple]:
        ids, start, *rest = piece
        return (ids[:at], start, *rest), (ids[at:], start + at, *rest)

    full: list[list[tuple]] = []
    count = np.zeros(window + 1, np.int64)  # open windows by fill level
    at_level: dict[int, list[list[tuple]]] = defaultdict(list)
    for piece in pieces:
        while len(piece[0]) >= window:
            head, piece = cut(piece, window)
            full.append([head])
        size = len(piece[0])
        if not size:
            continue
        levels = np.concatenate(([0], np.flatnonzero(count[: window - size + 1])))
        after = levels + size
        # The squares change by 2n + 1 where a level gains a window and by 1 - 2n where one leaves it.
        change = np.where(after < window, 2 * count[after] + 1, 0) + np.where(levels > 0, 1 - 2 * count[levels], 0)
        level = int(levels[len(levels) - 1 - np.argmin(change[::-1])])
        held = at_level[level].pop() if level else []
        count[level] -= level > 0
        held.append(piece)
        if level + size == window:
            full.append(held)
        else:
            at_level[level + size].append(held)
            count[level + size] += 1
    opened = [(level, held) for level in sorted(at_level, reverse=True) for held in at_level[level]]
    first, last = 0, len(opened) - 1
    while first < last:
        (level, held), (low, spare) = opened[first], opened[last]
        while level < window and spare:
            piece = spare.pop()
            part, left = cut(piece, window - level)
            held.append(part)
            level, low = level + len(part[0]), low - len(part[0])
            if len(left[0]):
                spare.append(left)
        opened[first], opened[last] = (level, held), (low, spare)
        if level == window:
            full.append(held)
            first += 1
        if not spare:
            last -= 1
    return full, opened[first][1] if first <= last else []


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenise and pack all documents; one row per piece of a document.

    Columns: the key, ``start`` and ``length`` (the piece inside its document, in ids), ``ids``
    (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (the
    piece inside its window).  Every document ends in ``end_id``; a null text is an empty one.
    Other columns of ``docs`` are not read.  Nothing is shuffled: each task packs the documents
    it reads, and a task that is run again gives the same windows.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    key_type = docs.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, carried, number = shared_tokenizer(definition), [], TaskContext.get().partitionId() << 33

        def rows(windows: list[list[tuple]]) -> pd.DataFrame:
            nonlocal number
            out = []
            for held in windows:
                offset = 0
                for ids, start, doc, tokens in held:
                    out.append((doc, start, len(ids), ids.astype("<u4").tobytes(), tokens, number, offset))
                    offset += len(ids)
                number += 1
            return pd.DataFrame(out, columns=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                encoded = tokenizer.encode(["" if t is None else t for t in part["text"]], end_id)
                carried += [(ids, 0, doc, len(ids)) for ids, doc in zip(encoded, part["key"])]
            full, carried = pack_pieces(carried, window)
            yield rows(full)
        if carried:
            yield rows([carried])

    schema = f"key {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    packed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(pack, schema)
    return packed.withColumnRenamed("key", key)
