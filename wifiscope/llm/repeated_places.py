"""Finding which of very many keyed places in documents have a key that occurs again."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACK_KEYS = 1 << 20
DEALT = "part int, keys binary, docs binary, places binary, times binary"

#: Documents, places (0 or more, under 2**62) and unsigned 64-bit keys, as parallel arrays.
Keyed = tuple[np.ndarray, np.ndarray, np.ndarray]


def dealt(parts: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with the bytes of its entries of every array."""
    order = np.argsort(parts, kind="stable")
    parts = parts[order]
    cuts = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
    columns = {"part": pa.array(parts[cuts[:-1]], pa.int32())}
    for name, values in arrays.items():
        values = values[order]
        columns[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def gathered(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """All entries of one array of dealt rows."""
    return np.frombuffer(b"".join(x.as_py() for x in table[name]), kind)


def repeated_places(rows: DataFrame, keyed: Callable[[Iterator[pa.RecordBatch]], Iterator[Keyed]], parts: int) -> DataFrame:
    """(doc_id, places) with the places whose key occurs at least twice, as bytes of 64-bit numbers.

    Each number is twice the place, plus 1 at exactly one place of every key.
    ``keyed`` finds documents, places and keys in the batches of ``rows``.

    Keys are dealt to ``parts`` by hash.  A task sends a key only once for
    each million of its keys and knows the other places of that key as repeated, so a
    key at a third of all places stays small.
    """
    home = lambda docs: (docs.view(np.uint64) % np.uint64(parts)).astype(np.int32)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(found: list[Keyed]) -> Iterator[pa.RecordBatch]:
            docs, places, keys = (np.concatenate(c) for c in zip(*found))
            order = np.argsort(keys, kind="stable")
            first = np.append(True, np.diff(keys[order]) != 0)
            times = np.zeros(len(keys), np.uint8)
            times[order[first]] = 1 + np.append(~first[1:], False)[first].astype(np.uint8)
            # Entries stay in the order of documents and places, which compresses well.
            known = times == 0
            part = np.where(known, home(docs), ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32))
            yield dealt(part, keys=np.where(known, np.uint64(0), keys), docs=docs, places=places, times=times)

        found, size = [], 0
        for some in keyed(batches):
            found.append(some)
            size += len(some[0])
            if size >= PACK_KEYS:
                yield from pack(found)
                found, size = [], 0
        if size:
            yield from pack(found)

    def answered(table: pa.Table) -> pa.Table:
        keys, times = gathered(table, "keys", np.uint64), gathered(table, "times", np.uint8)
        docs, places = gathered(table, "docs", np.int64), gathered(table, "places", np.int64)
        known = np.flatnonzero(times == 0)
        order = np.flatnonzero(times)
        order = order[np.argsort(keys[order], kind="stable")]
        heads = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        if len(heads):
            totals = np.add.reduceat(times[order].astype(np.int64), heads)
            first = np.zeros(len(order), np.int64)
            first[heads] = 1
            keep = np.repeat(totals > 1, np.diff(np.append(heads, len(order))))
            order, first = order[keep], first[keep]
        else:
            first = np.array([], np.int64)
        docs = np.concatenate([docs[order], docs[known]])
        places = np.concatenate([2 * places[order] + first, 2 * places[known]])
        return pa.Table.from_batches([dealt(home(docs), docs=docs, places=places)])

    def by_document(table: pa.Table) -> pa.Table:
        docs, places = gathered(table, "docs", np.int64), gathered(table, "places", np.int64)
        order = np.argsort(docs, kind="stable")
        docs, places = docs[order], places[order]
        cuts = np.append(np.flatnonzero(np.append(True, docs[1:] != docs[:-1])), len(docs))
        return pa.table({"doc_id": docs[cuts[:-1]], "places": pa.array([places[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    answers = rows.mapInArrow(asked, DEALT).groupBy("part").applyInArrow(answered, "part int, docs binary, places binary")
    return answers.groupBy("part").applyInArrow(by_document, "doc_id long, places binary")
