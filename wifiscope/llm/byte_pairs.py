"""Byte-level byte-pair encoding of texts, and decoding.

A split pattern cuts a text into pieces, and pairs of neighbouring parts of a
piece merge in the order of their ranks, the leftmost of equal rank first.  The
pieces of many texts are merged together, as one linked list of parts.  Its pairs
wait in a queue with one bucket of places for each rank.  Bitmaps over the ranks,
each 64 times smaller than the one below it, lead to the first bucket in use, so a
merge takes about the same time however long its piece is.  Pairs that an earlier
merge changed stay in their bucket and are skipped when their turn comes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are encoded together up to about this many characters; a longer text on its own.
GROUP_LENGTH = 1 << 23
#: A task remembers the tokens of about so many pieces.
KNOWN_PIECES = 1 << 18
#: New pieces merge together up to this many bytes; a longer piece on its own.
MERGED_BYTES = 1 << 21
#: Results leave a task in arrays of about so many tokens or bytes, so that it never holds those of a whole batch.
ARRAY_LENGTH = 1 << 20
BITS = 64
NO_RANK = -1
#: Stands between pieces; no text in UTF-8 contains this byte.
GAP = b"\xff"


class RankQueue:
    """Places by rank; the bucket of the lowest rank comes first."""

    def __init__(self, ranks: int) -> None:
        self.buckets: dict[int, array] = {}
        self.levels: list[list[int]] = []
        while not self.levels or ranks > 1:
            ranks = -(-ranks // BITS)
            self.levels.append([0] * ranks)

    def add(self, rank: int, places: np.ndarray) -> None:
        """Open the bucket of a rank that has none."""
        self.buckets[rank] = array("i", places.astype(np.int32).tobytes())
        for level in self.levels:
            rank, bit = divmod(rank, BITS)
            level[rank] |= 1 << bit

    def take(self) -> tuple[int, np.ndarray]:
        """Remove the first bucket; return its rank and its distinct places in ascending order."""
        rank = 0
        for level in reversed(self.levels):
            rank = rank * BITS + (level[rank] & -level[rank]).bit_length() - 1
        at = rank
        for level in self.levels:
            at, bit = divmod(at, BITS)
            level[at] ^= 1 << bit
            if level[at]:
                break
        return rank, np.unique(np.frombuffer(self.buckets.pop(rank), np.int32))


class Vocabulary:
    """Tokens and the ranks of the pairs that merge into them."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.size = ranks, max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # A text's parts never contain the gap, so longer tokens with it serve none.
        splits = [
            (ranks[token[:i]] * self.size + ranks[token[i:]], rank)
            for token, rank in ranks.items() if GAP not in token
            for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        ]
        pairs, merged = np.array([*sorted(splits), (self.size**2, NO_RANK)]).T
        self.pairs, self.merged = np.ascontiguousarray(pairs), merged.astype(np.int32)
        both = np.arange(1 << 16)
        self.byte_pairs = self.rank(self.bytes[both >> 8], self.bytes[both & 255])
        # Tokens that can form a pair of lower rank than their own.
        self.early = np.zeros(self.size, bool)
        for part in (pairs // self.size, pairs % self.size):
            self.early[part[:-1][merged[:-1] < part[:-1]]] = True

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, or NO_RANK."""
        pair = left * np.int64(self.size) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], np.int32(NO_RANK))


def _without_overlaps(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Places whose pairs merge when the leftmost goes first: every other one of a row of overlapping pairs."""
    overlaps = np.append(False, after[places[:-1]] == places[1:])
    if not overlaps.any():
        return places
    at = np.arange(len(places))
    return places[(at - np.maximum.accumulate(np.where(overlaps, 0, at))) % 2 == 0]


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all pieces on end, and the number of each piece's tokens."""
    codes = np.frombuffer(GAP.join([b"", *pieces, b""]), np.uint8)
    # By the first byte of a part: its token, the rank of its pair with the next part, and where that and the one before begin.
    token = vocabulary.bytes[codes]
    pair = np.append(vocabulary.byte_pairs[codes[:-1].astype(np.uint16) << 8 | codes[1:]], np.int32(NO_RANK))
    after, before = np.arange(1, len(codes) + 1, dtype=np.int32), np.arange(-1, len(codes) - 1, dtype=np.int32)
    alive, queue = np.ones(len(codes), bool), RankQueue(vocabulary.size)
    order = np.argsort(pair, kind="stable")
    cuts = np.flatnonzero(np.diff(pair[order], prepend=NO_RANK)).tolist()
    for start, end in pairwise([*cuts, len(order)]):
        queue.add(int(pair[order[start]]), order[start:end])
    while queue.buckets:
        rank, places = queue.take()
        left = _without_overlaps(places[pair[places] == rank], after)
        if len(left) > 1 and vocabulary.early[rank]:
            ranks = np.stack([vocabulary.rank(token[before[left]], rank), vocabulary.rank(np.full_like(left, rank), token[after[after[left]]])])
            if ((ranks > NO_RANK) & (ranks < rank)).any() or NO_RANK < vocabulary.rank(np.array([rank]), rank)[0] < rank:
                # The pair that the first merge makes goes before the others of this rank.
                queue.add(rank, places[places > left[0]])
                left = left[:1]
        right = after[left]
        end = after[right]
        token[left], after[left], before[end], alive[right], pair[right] = rank, end, left, False, NO_RANK
        changed = np.concatenate([before[left], left])
        pair[changed] = new = vocabulary.rank(token[changed], token[after[changed]])
        for place, rank in zip(changed[new > NO_RANK].tolist(), new[new > NO_RANK].tolist()):
            if rank in queue.buckets:
                queue.buckets[rank].append(place)
            else:
                queue.add(rank, np.array([place]))
    gaps = np.flatnonzero(codes[alive] == GAP[0])
    return np.delete(token[alive], gaps).astype(np.int32), np.diff(gaps) - 1


class Numbers(dict):
    """Numbers of pieces in the order in which they were first asked for."""

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        return number


class Encoder:
    """Tokens of texts, remembered by piece."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.vocabulary, self.split = Vocabulary(ranks), regex.compile(split).findall
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.tokens, self.ends = Numbers(), np.array([], np.int32), np.zeros(1, np.int64)

    def _learn(self) -> None:
        """Work out the tokens of the pieces that are new."""
        new = [piece.encode() for piece in list(self.numbers)[len(self.ends) - 1 :]]
        whole = np.array([self.vocabulary.ranks.get(piece, NO_RANK) for piece in new], np.int32)
        rest = whole == NO_RANK
        counts = np.ones(len(new), np.int64)
        unmerged = [piece for piece, own in zip(new, rest) if own]
        groups = np.cumsum([0, *map(len, unmerged)]) // MERGED_BYTES
        cuts = [*np.flatnonzero(np.diff(groups, prepend=-1)).tolist(), len(unmerged)]
        found = [merge_pieces(unmerged[start:end], self.vocabulary) for start, end in pairwise(cuts) if end > start]
        if found:
            merged, counts[rest] = map(np.concatenate, zip(*found))
        tokens = np.repeat(whole, counts)
        if found:
            tokens[np.repeat(rest, counts)] = merged
        self.tokens = np.append(self.tokens, tokens)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(counts))

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Tokens of each text."""
        group, length = [], 0
        for text in texts:
            group.append(np.fromiter(map(self.numbers.__getitem__, self.split(text)), np.int32))
            length += len(text)
            if length >= GROUP_LENGTH:
                yield from self._encoded(group)
                group, length = [], 0
        yield from self._encoded(group)

    def _encoded(self, group: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Tokens of texts that are given as numbers of pieces."""
        self._learn()
        for pieces in group:
            starts = self.ends[pieces]
            counts = self.ends[pieces + 1] - starts
            yield self.tokens[np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        if len(self.numbers) > KNOWN_PIECES:
            self._forget()


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks by token, from lines of a token in base 64 and its rank."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}
    if any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("the ranks must hold every single byte, or some texts have no tokens")
    return ranks


@lru_cache(maxsize=2)
def _encoder(data: bytes, split: str) -> Encoder:
    return Encoder(parse_ranks(data), split)


@lru_cache(maxsize=2)
def _tokens(data: bytes) -> dict[int | None, bytes]:
    return {rank: token for token, rank in parse_ranks(data).items()} | {None: b""}


def read_ranks(path: str) -> bytes:
    """Content of a local file of ranks, checked; it goes to the tasks with their code."""
    with open(path, "rb") as file:
        data = file.read()
    parse_ranks(data)
    return data


def _in_arrays(rows: Iterable[np.ndarray | bytes], array: Callable[[list], pa.Array]) -> Iterator[pa.Array]:
    """The rows in order, in arrays that hold about ARRAY_LENGTH elements."""
    found, length = [], 0
    for row in rows:
        found.append(row)
        length += len(row)
        if length >= ARRAY_LENGTH:
            yield array(found)
            found, length = [], 0
    yield array(found)


def encoded(text: Column | str, ranks: bytes, split: str = SPLIT) -> Column:
    """Tokens of a text as an array of ints; a null text has none.

    ``ranks`` comes from :func:`read_ranks`.  Special tokens count as plain
    text.  Letters and digits are those of the installed ``regex`` package.
    """

    def lists(found: list[np.ndarray]) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate([np.array([], np.int32), *found])))

    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = (text.as_py() or "" for batch in batches for text in batch)
        return _in_arrays(_encoder(ranks, split).encode(texts), lists)

    return F.arrow_udf(tokens, "array<int>")(text)


def decoded(tokens: Column | str, ranks: bytes) -> Column:
    """Bytes that an array of tokens stands for; null arrays and null tokens stand for none."""

    def text(row: pa.ListScalar) -> bytes:
        own = row.values
        # Without nulls, NumPy makes the list much faster.
        own = [] if own is None else own.to_pylist() if own.null_count else own.to_numpy().tolist()
        return b"".join(map(_tokens(ranks).__getitem__, own))

    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_arrays((text(row) for batch in batches for row in batch), lambda found: pa.array(found, pa.binary()))

    return F.arrow_udf(joined, "binary")(tokens)
