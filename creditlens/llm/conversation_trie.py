"""The trie of all conversation openings, to see how much training text conversations share.

Each turn becomes an id of 16 bytes, so a conversation is a byte string and an opening of it a
prefix.  Spark sorts the strings into slices of equal size.  Each task takes its slice in blocks,
builds an adaptive radix tree of each and counts what the block adds to every node.  The counts of
a node that lies in several blocks add up, because each block knows the string before and after it.
Texts are never shuffled, and neither a common opening nor a conversation with many copies lands
in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.sources.storage import cut_lineage

#: Bytes of a turn id.
WIDTH = 16

# Children by their next byte.  A node starts with the smallest layout and grows.


class _Listed:
    """Up to 4 or 16 children: their bytes side by side, searched in turn."""

    def __init__(self, room: int = 4):
        self.room, self.keys, self.nodes = room, bytearray(), []

    def find(self, byte: int) -> _Node | None:
        at = self.keys.find(byte)
        return None if at < 0 else self.nodes[at]

    def add(self, byte: int, node: _Node) -> _Listed | _Indexed:
        if len(self.nodes) == self.room:
            grown = _Listed(16) if self.room == 4 else _Indexed()
            for key, child in zip(self.keys, self.nodes):
                grown.add(key, child)
            return grown.add(byte, node)
        self.keys.append(byte)
        self.nodes.append(node)
        return self

    def __iter__(self) -> Iterator[_Node]:
        return iter(self.nodes)


class _Indexed:
    """Up to 48 children: a table of 256 bytes says where each stands."""

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def find(self, byte: int) -> _Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def add(self, byte: int, node: _Node) -> _Indexed | _Direct:
        if len(self.nodes) == 48:
            grown = _Direct()
            for key, place in enumerate(self.places):
                if place:
                    grown.add(key, self.nodes[place - 1])
            return grown.add(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[_Node]:
        return iter(self.nodes)


class _Direct:
    """Any number of children: one place for each byte."""

    def __init__(self):
        self.nodes: list[_Node | None] = [None] * 256

    def find(self, byte: int) -> _Node | None:
        return self.nodes[byte]

    def add(self, byte: int, node: _Node) -> _Direct:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[_Node]:
        return (node for node in self.nodes if node is not None)


class _Node:
    """A branching point or the end of a string, with the bytes that lead to it from the one above.

    ``key`` is a string that runs through the node, ``chars`` the text lengths of its turns, and ``ids``
    the conversations that end here.
    """

    __slots__ = ("path", "key", "chars", "ids", "children")

    def __init__(self, path: bytes, key: bytes, chars, ids: list[int]):
        self.path, self.key, self.chars, self.ids, self.children = path, key, chars, ids, _Listed()


class RadixTree:
    """An adaptive radix tree: single-child chains are one node, and nodes grow with their children."""

    def __init__(self):
        self.root = _Node(b"", b"", (), [])

    def add(self, key: bytes, chars, ids: list[int]) -> None:
        """Add conversations with the same turns; ``key`` joins the turn ids."""
        node, at = self.root, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                same = next(i for i, byte in enumerate(path) if at + i == len(key) or key[at + i] != byte)
                below = _Node(path[same + 1 :], node.key, node.chars, node.ids)
                below.children = node.children
                node.path, node.ids, node.children = path[:same], [], _Listed().add(path[same], below)
                path = node.path
            at += len(path)
            if at == len(key):
                node.ids = node.ids + ids
                return
            child = node.children.find(key[at])
            if child is None:
                node.children = node.children.add(key[at], _Node(key[at + 1 :], key, chars, ids))
                return
            node, at = child, at + 1


def _prefix_digests(key: bytes) -> set[bytes]:
    state, digests = hashlib.sha256(), {hashlib.sha256().digest()}
    for at in range(0, len(key), WIDTH):
        state.update(key[at : at + WIDTH])
        digests.add(state.digest())
    return digests


_COUNTS = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _block_counts(tree: RadixTree, before: bytes | None, open_end: bytes | None) -> Iterator[tuple]:
    """What a block adds to each node at a whole turn: the columns of ``_COUNTS``, then the ids ending there.

    Nodes on the way to ``before``, the string ahead of the block, have been counted already.  The
    string ``open_end`` goes on in the next block, so its end is no leaf here.
    """
    known = set() if before is None else _prefix_digests(before)
    visits, stack = [], [(tree.root, -1, 0, -1, hashlib.sha256(), None)]
    while stack:
        node, above, start, done, state, parent = stack.pop()
        end, turns = start + len(node.path), []
        for depth in range(done + 1, end // WIDTH + 1):
            if depth:
                state = state.copy()
                state.update(node.key[(depth - 1) * WIDTH : depth * WIDTH])
            turns.append((depth, state.digest(), parent))
            parent = turns[-1][1]
        here = len(visits)
        visits.append((node, above, turns))
        stack.extend((child, here, end + 1, end // WIDTH, state, parent) for child in node.children)

    # Children come after their parents in this list, so going backwards adds them up first.
    sums = [[0, None, 0, 0, 0] for _ in visits]
    for (node, above, turns), (convs, first, fresh, leaves, saved) in zip(reversed(visits), reversed(sums)):
        ids = node.ids
        if ids:
            if not convs and node.key != open_end:
                leaves += 1
            convs += len(ids)
            first = ids[0] if first is None else min(first, ids[0])
        for depth, digest, parent in reversed(turns):
            new = digest not in known
            saved += (convs - new) * int(node.chars[depth - 1]) if depth else 0
            yield digest, parent, depth, first, convs, fresh, leaves, saved, ids
            fresh, ids = int(new), []
        if above >= 0:
            up = sums[above]
            up[0] += convs
            up[1] = first if up[1] is None else min(up[1], first)
            up[2] += fresh
            up[3] += leaves
            up[4] += saved


def _count_blocks(neighbours: dict[int, tuple[bytes | None, bytes | None]]):
    """The counts of each block of a sorted slice; ``neighbours`` has the strings around each slice."""

    def counts(rows: pd.DataFrame, before: bytes | None, after: bytes | None) -> pd.DataFrame:
        tree, run, key, chars = RadixTree(), [], None, None
        for conv_id, next_key, next_chars in zip(rows["conv_id"], map(bytes, rows["key"]), rows["chars"]):
            if next_key != key and run:
                tree.add(key, chars, run)
                run = []
            key, chars = next_key, next_chars
            run.append(conv_id)
        tree.add(key, chars, run)
        open_end = key if after is not None and after.startswith(key) else None
        found = [(*c[:-1], c[-1][0] if c[-1] else None, ",".join(map(str, c[-1]))) for c in _block_counts(tree, before, open_end)]
        return pd.DataFrame(found, columns=[*[c.split()[0] for c in _COUNTS.split(", ")], "first_end", "ends"]).astype({"first_end": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, before, after = None, None, None
        for rows in batches:
            if not len(rows):
                continue
            if held is None:
                before, after = neighbours[int(rows["slice"].iloc[0])]
            else:
                yield counts(held, before, bytes(rows["key"].iloc[0]))
                before = bytes(held["key"].iloc[-1])
            held = rows
        if held is not None:
            yield counts(held, before, after)

    return run


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the counts of each node, whose rows come together, and hash the ids that end at it in order."""
    names = [c.split()[0] for c in _COUNTS.split(", ")]
    node, total, digest = None, None, None
    for rows in batches:
        done = []
        for *row, ends in rows[[*names, "ends"]].itertuples(index=False, name=None):
            if row[0] != node:
                if node is not None:
                    done.append((*total, digest.hexdigest()))
                node, total, digest, empty = row[0], row, hashlib.sha256(), True
            else:
                total[3] = min(total[3], row[3])
                for at in range(4, len(names)):
                    total[at] += row[at]
            if ends:
                digest.update((ends if empty else "," + ends).encode())
                empty = False
        yield pd.DataFrame(done, columns=[*names, "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*total, digest.hexdigest())], columns=[*names, "ends_sha256"])


def turn_identity(role: Column, text: Column) -> Column:
    """What the trie keeps of a turn: an id that equal turns share, and the text's length.

    The id is the start of a SHA-256 digest.  Null roles and texts count as empty.
    """
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    return F.struct(F.unhex(F.left(digest, F.lit(2 * WIDTH))).alias("id"), F.length(text).alias("chars"))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` as :func:`turn_identity` writes them.

    Turns without a number come first; turns with the same number follow their roles, then their ids.
    Repeated rows are repeated turns.  A conversation is one row: 20 bytes a turn, without texts.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), turn_identity(F.col("role"), F.col("text")).alias("said"))
    ordered = F.sort_array(F.collect_list(turn))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: t["said"]).alias("turns"))


def opening_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations (``conv_id`` and ``turns``), the empty one included.

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the number of turns, and
    ``parent_conv_id`` the ``conv_id`` of the opening one turn shorter.  ``n_convs`` counts the
    conversations that start so, ``n_children`` the openings one turn longer, and ``n_leaves`` those below
    (or this one) that nothing continues.  ``saved_tokens`` is the text, in code points, that need not be
    repeated if every turn from here on is stored once.  ``ends_sha256`` is a digest of the
    conversations that end here.

    No conversations give no rows; conversations without turns belong to the empty opening only.
    """
    keys = conversations.select(
        "conv_id",
        F.coalesce(F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), "")), F.lit(b"")).alias("key"),
        F.coalesce(F.transform("turns", lambda t: t["chars"]), F.array().cast("array<int>")).alias("chars"),
    )
    slices = cut_lineage(
        keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").withColumn("slice", F.spark_partition_id())
    )
    # Two strings a slice come to the driver.
    edges = slices.groupBy("slice").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("slice").collect()
    lows, highs = [bytes(e["low"]) for e in edges], [bytes(e["high"]) for e in edges]
    around = {e["slice"]: x for e, x in zip(edges, zip([None, *highs], [*lows[1:], None]))}
    counted = slices.mapInPandas(_count_blocks(around), f"{_COUNTS}, first_end long, ends string")
    nodes = cut_lineage(
        counted.repartition("node").sortWithinPartitions("node", "first_end").mapInPandas(_add_up, f"{_COUNTS}, ends_sha256 string")
    )
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
