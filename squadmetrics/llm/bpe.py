"""Byte-level BPE encoding and decoding in linear time.

A text is cut by the split pattern and every piece is encoded on its own. An
automaton over the vocabulary walks from longest match to longest match; where a
token cannot follow the one before it, shorter ones are tried, then earlier places. Two tokens can be neighbours exactly when merging their joined
bytes would give the two back, which is remembered per pair. A sequence of such
neighbours is unique, so the result equals that of the merge rules.
"""

from __future__ import annotations

import base64
import re
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The pattern that the rank files of this vocabulary family are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts of ASCII characters only, which the standard library splits faster.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""

# What a Python worker remembers at most: pieces, and pairs of tokens.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64


class _Known(dict):
    """Packed ids by piece, made when first asked for; only short pieces are kept.

    When half of ``REMEMBERED`` is full, the pieces become the older half, from
    which those still in use come back.
    """

    def __init__(self, encode_piece):
        self.encode_piece, self.older = encode_piece, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            found = self.encode_piece(piece.encode())
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids

    def make_room(self) -> None:
        if len(self) > REMEMBERED // 2:
            self.older = dict(self)
            self.clear()


class Codec:
    """Encodes and decodes with the ranks in ``table``: lines of a token in base64, a space and its rank."""

    def __init__(self, table: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = {rank: len(token) for rank, token in self.tokens.items()}
        self.by_rank = np.full(max(self.tokens) + 1, None, object)
        self.by_rank[list(self.tokens)] = list(self.tokens.values())
        self.pieces = regex.compile(pattern).findall
        self.ascii_pieces = re.compile(ASCII_PATTERN, re.ASCII).findall if pattern == SPLIT_PATTERN else self.pieces
        self.matches = ahocorasick.Automaton()
        # The tokens that merging their own bytes gives back.
        self.whole: dict[bytes, int] = {}
        # The two tokens that each token was merged from; a single byte is its own.
        self.halves: dict[int, tuple[int, int]] = {}
        for token, rank in self.ranks.items():
            before, last = [[], *self.merges(token)][-2:]
            if last == [token]:
                self.matches.add_word(token.decode("latin-1"), rank)
                self.whole[token] = rank
                self.halves[rank] = (self.ranks[before[0]], self.ranks[before[1]]) if len(before) == 2 else (rank, rank)
        self.matches.make_automaton()
        self.longest = max(map(len, self.whole))
        self.known = _Known(self.encode_piece)
        self.neighbours: dict[tuple[int, int], bool] = {}

    def merges(self, data: bytes) -> list[list[bytes]]:
        """``data`` as single bytes and after each merge, lowest rank first; quadratic, for the tokens themselves."""
        states = [[data[i : i + 1] for i in range(len(data))]]
        while len(parts := states[-1]) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 1 << 62:
                break
            states.append([*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]])
        return states

    def can_follow(self, first: int, second: int) -> bool:
        """Whether two tokens stay apart when their joined bytes are merged.

        Goes back through the merges that made them. Whatever stood on both
        sides of the border at one time must not have merged before either side
        was taken into a larger token; of equal ranks the leftmost merges first.
        """
        answer = self.neighbours.get((first, second))
        if answer is None:
            if len(self.neighbours) > REMEMBERED:
                self.neighbours.clear()
            left, right, left_taken, right_taken, answer = first, second, 1 << 62, 1 << 62, True
            while True:
                joined = self.ranks.get(self.tokens[left] + self.tokens[right])
                if joined is not None and joined < left_taken and joined <= right_taken:
                    answer = False
                    break
                made = [-1 if self.lengths[t] == 1 else t for t in (left, right)]
                if made == [-1, -1]:
                    break
                if made[0] > made[1]:
                    left_taken, left = left, self.halves[left][1]
                else:
                    right_taken, right = right, self.halves[right][0]
            self.neighbours[first, second] = answer
        return answer

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        lengths, neighbours, whole = self.lengths, self.neighbours, self.whole
        found = [token for _, token in self.matches.iter_long(piece.decode("latin-1"))]
        for i, pair in enumerate(zip(found, found[1:], strict=False), 1):
            if not (neighbours[pair] if pair in neighbours else self.can_follow(*pair)):
                break
        else:
            return found
        # From here on, the tokens from ``at`` to ``end`` and shorter ones are open.
        del found[i:]
        at = sum(map(lengths.__getitem__, found))
        end = at + lengths[pair[1]] - 1
        while at < len(piece):
            while end > at:
                token = whole.get(piece[at:end])
                if token is not None:
                    pair = found[-1] if found else None, token
                    if not found or (neighbours[pair] if pair in neighbours else self.can_follow(*pair)):
                        found.append(token)
                        at, end = end, min(end + self.longest, len(piece))
                        break
                end -= 1
            else:
                at, end = at - lengths[found.pop()], at - 1
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        self.known.make_room()
        return b"".join(map(self.known.__getitem__, self.ascii_pieces(text) if text.isascii() else self.pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self.by_rank[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=2)
def _codec(table: bytes) -> Codec:
    """One codec for each table and Python worker."""
    return Codec(table)


def read_ranks(spark: SparkSession, path: str):
    """The rank file at ``path`` for ``token_ids`` and ``decoded``; it is read once and sent to every executor.

    A rank file's size is that of its vocabulary, about a megabyte.
    """
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def token_ids(text: Column, ranks) -> Column:
    """The ids of whole texts, packed as little-endian unsigned 32-bit integers; a null or empty text has none.

    Special tokens in a text are ordinary text.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        return pa.array([codec.encode(t.as_py() or "") for t in texts], pa.binary())

    return encode(text)


def decoded(ids: Column, ranks) -> Column:
    """The bytes that packed ``ids`` stand for; null stays null. An id outside the vocabulary raises."""

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        return pa.array([None if not p.is_valid else codec.decode(p.as_py()) for p in packed], pa.binary())

    return decode(ids)
