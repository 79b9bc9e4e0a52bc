"""Hashes of words and of word sequences, computed for whole batches of texts.

A word is a run of bytes other than space and the control characters 9 to 13;
A to Z count as lower case.  Hashes have 64 bits and depend on nothing but the
words, so they can be compared across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to this many bytes; a longer text on its own.
BATCH_BYTES = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
BYTES[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
#: With these gaps words are runs of ASCII letters, digits and all characters beyond ASCII.
PUNCTUATION = ~np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_powers: dict[str, np.ndarray] = {}


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _power(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < count:
        size = max(count, BATCH_BYTES)
        for name, base in (("up", int(BASE)), ("down", pow(int(BASE), -1, 2**64))):
            _powers[name] = np.cumprod(np.full(size, base, np.uint64), dtype=np.uint64)
    return _powers["up"], _powers["down"]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that copies made of a batch stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts on end, and where each begins and the last ends; nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    joined = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.array([], np.uint8)
    return joined, offsets - offsets[0]


def _word_bounds(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte after it; words end where their text ends."""
    inside = ~gaps[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = inside & (cut[:-1] | ~np.append(False, inside[:-1]))
    ends = inside & (cut[1:] | ~np.append(inside[1:], False))
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(column: pa.Array, gaps: np.ndarray = SPACES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: index of the first text, hashes of all words, and where each text's words begin and the last end.

    ``gaps`` tells for every byte whether it lies between words.
    """
    data, offsets = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BATCH_BYTES, "right")) - 1)
        cuts = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        if len(part):
            starts, ends = _word_bounds(part, cuts, gaps)
            up, down = _power(len(part))
            sums = np.append(np.uint64(0), np.cumsum(BYTES[part] * up[: len(part)], dtype=np.uint64))
            hashes = mixed((sums[ends] - sums[starts]) * down[starts])
            yield first, hashes, np.searchsorted(starts, cuts)
        else:
            yield first, np.array([], np.uint64), np.zeros(last - first + 1, np.int64)
        first = last


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.array([], np.uint64)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = total * BASE + words[i : i + count]
    return mixed(total)


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word runs; a text of fewer words is one run, one without words has none."""
    for _, words, bounds in word_hashes(column):
        runs = sequence_hashes(words, length)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            count = end - start
            if count >= length:
                own = np.sort(runs[start : end - length + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            else:
                yield sequence_hashes(words[start:end], count) if count else words[:0]
