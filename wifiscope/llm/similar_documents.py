"""Exact similarity join of documents on their sets of word runs (shingles).

Two documents link when ``percent`` per cent of their united shingles are
common to both.  The result is the component of each document, complete for
every link, without writing out all pairs of a group of copies:

1. Equal sets are one class, and its first document stands for it in what follows.
2. Shingles are counted.  A linked document shares at least ``percent`` per
   cent of its own shingles, so one with fewer repeated shingles drops out, and
   of the others the rarest shingles up to that share must meet a partner's.
   These few shingles tie the remaining documents into candidate groups.
3. Candidate groups are cut into tiles of bounded size.  In a tile, documents
   lie in order of size and meet only those of a compatible size that aren't in
   their component yet.  Hashed bitmaps of the sets bound each overlap from
   above by bit counts; pairs that may still link are decided by intersecting
   the sorted sets.

A group too large for one tile is joined inside its tiles first, then between
one document of each component found, and finally everything outside a group's
largest component meets the whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiscope.llm.components import connected_components
from wifiscope.llm.prefilter import by_likely_partner
from wifiscope.llm.words import shingle_sets, small_batches
from wifiscope.sources.tables import stage_table

WORDS = 5
PERCENT = 75
#: Shingles that one task counts or compares at a time.
TILE_SHINGLES = 1 << 21
PACK_SHINGLES = 1 << 19
#: The table of candidates, of so many bytes a row at most, is sent to all tasks up to this size; beyond it the join shuffles.
BROADCAST_BYTES = 32 << 20
CANDIDATE_BYTES = 64
#: From so many documents per distinct set on, the shingles of copies aren't counted: they would make every shingle a repeated one.
COPIES_WORTH_SKIPPING = 1.5


def _least_common(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Shingles that a document of this size shares with any it links to."""
    return -(-size * percent // 100)


def shingle_profiles(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, set_key) of documents (doc_id, text); equal sets have equal keys."""

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, keys = [], []
            for own in shingle_sets(batch.column("text"), words):
                sizes.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "n_shingles", "set_key"])

    return documents.select("doc_id", "text").mapInArrow(profiles, "doc_id long, n_shingles long, set_key binary")


PACKED = "part int, docs binary, sizes binary, counts binary, shingles binary, times binary"


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last one ends."""
    return np.append(np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1])), len(values))


def _packed(parts: np.ndarray, owners: np.ndarray, docs: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, times: np.ndarray | None) -> pa.RecordBatch:
    """One row for each part: its documents, their sizes, how many entries each has, and the entries.

    ``parts``, ``shingles`` and ``times`` have a value for each entry, ``docs`` and
    ``sizes`` one for each document, and ``owners`` the place of an entry's document there.
    """
    order = np.argsort(parts, kind="stable")
    cuts = _runs(parts[order])
    rows: list[tuple] = []
    for start, end in zip(cuts[:-1], cuts[1:]):
        at = order[start:end]
        own = owners[at]
        heads = _runs(own)
        first, counts = own[heads[:-1]], np.diff(heads).astype(np.int32)
        rows.append((int(parts[at[0]]), docs[first].tobytes(), sizes[first].tobytes(), counts.tobytes(), shingles[at].tobytes(), b"" if times is None else times[at].tobytes()))
    names = [c.split()[0] for c in PACKED.split(", ")]
    kinds = [pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)], names)


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """The values of one packed column, those of all rows on end."""
    return np.frombuffer(b"".join(x.as_buffer() for x in table[name]), kind)


def repeated_in_part(table: pa.Table, n_parts: int) -> pa.Table:
    """The shingles of one part that occur more than once, with their number, packed by document.

    Entries refer to their document by its place, and one array is sorted where it
    lies: a task holds some 35 bytes for each shingle of the part.
    """
    docs, sizes, prints = _unpacked(table, "docs", np.int64), _unpacked(table, "sizes", np.int64), _unpacked(table, "shingles", np.uint32)
    places = prints.astype(np.uint64) << np.uint64(32)
    places |= np.arange(len(prints), dtype=np.uint32)
    places.sort()
    runs = _runs((places >> np.uint64(32)).astype(np.uint32))
    lengths = np.diff(runs).astype(np.int32)
    times = np.empty(len(prints), np.int32)
    times[places.astype(np.uint32)] = np.repeat(lengths, lengths)
    del places, runs, lengths
    again = times > 1
    owners = np.repeat(np.arange(len(docs), dtype=np.int32), _unpacked(table, "counts", np.int32))[again]
    shingles = (np.uint64(table["part"][0].as_py()) << np.uint64(32)) | prints[again]
    parts = (np.abs(docs) % n_parts).astype(np.int32)[owners]
    return pa.Table.from_batches([_packed(parts, owners, docs, sizes, shingles, times[again])])


def rarest_of_documents(table: pa.Table, percent: int) -> pa.Table:
    """Of each document's repeated shingles the rarest, as many as must include one that a linked document has."""
    docs, first, at = np.unique(_unpacked(table, "docs", np.int64), return_index=True, return_inverse=True)
    sizes, counts = _unpacked(table, "sizes", np.int64)[first], _unpacked(table, "counts", np.int32)
    owners, shingles = np.repeat(at.astype(np.int32), counts), _unpacked(table, "shingles", np.uint64)
    order = np.lexsort((shingles, _unpacked(table, "times", np.int32), owners))
    repeated = np.bincount(owners, minlength=len(docs))
    needed = np.maximum(repeated - _least_common(sizes, percent) + 1, 0)
    # The first ones of each document's run in this order.
    skipped = np.cumsum(repeated) - repeated - (np.cumsum(needed) - needed)
    kept = order[np.arange(needed.sum()) + np.repeat(skipped, needed)]
    return pa.table({"doc_id": np.repeat(docs, needed), "shingle": shingles[kept].view(np.int64)})


def rare_repeated_shingles(documents: DataFrame, total: int, words: int = WORDS, percent: int = PERCENT, tile: int = TILE_SHINGLES) -> DataFrame:
    """(doc_id, shingle): the shingles of which any linked pair of documents has one in common.

    Shingles are dealt by hash into parts of about ``tile``, and within a part
    told apart by 32 further bits.  Two shingles that agree in all of these
    count as one, which can only add candidates.
    """
    n_parts = max(1, -(-total // tile))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
            lengths = np.array([len(s) for s in sets], np.int64)
            hashes = np.concatenate(sets)
            parts = ((hashes >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int32)
            owners = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
            return _packed(parts, owners, np.array(ids, np.int64), lengths, hashes.astype(np.uint32), None)

        ids, sets, size = [], [], 0
        for batch in small_batches(batches):
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), words)):
                ids.append(doc_id)
                sets.append(own)
                size += len(own)
                if size >= PACK_SHINGLES:
                    yield packed(ids, sets)
                    ids, sets, size = [], [], 0
        if size:
            yield packed(ids, sets)

    def counted(table: pa.Table) -> pa.Table:
        return repeated_in_part(table, n_parts)

    def rarest(table: pa.Table) -> pa.Table:
        return rarest_of_documents(table, percent)

    shingles = documents.select("doc_id", "text").mapInArrow(dealt, PACKED)
    repeated = shingles.groupBy("part").applyInArrow(counted, PACKED)
    return repeated.groupBy("part").applyInArrow(rarest, "doc_id long, shingle long").distinct()


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits for each set, at least twice as many as the largest set has members."""
    width = max(64, 1 << int(2 * max(map(len, sets)) - 1).bit_length())
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bits = np.concatenate(sets) & np.uint64(width - 1)
    maps = np.zeros((len(sets), width // 64), np.uint64)
    np.bitwise_or.at(maps, (rows, (bits >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bits & np.uint64(63)))
    return maps


def links_in_tile(ids: np.ndarray, labels: np.ndarray, outside: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all documents of a tile whose components the tile's links connect.

    Documents of equal label are connected already.  At least one of a pair
    must be marked ``outside``.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sets, roots, outside, ids = [sets[i] for i in order], labels[order].copy(), outside[order], ids[order]
    sizes, maps, found = np.array([len(s) for s in sets]), _bitmaps(sets), []
    for i in range(1, len(sets)):
        low = np.searchsorted(sizes, _least_common(int(sizes[i]), percent))
        near = low + np.flatnonzero((roots[low:i] != roots[i]) & (outside[low:i] | outside[i]))
        if not len(near):
            continue
        most = np.minimum(
            sizes[i] - np.bitwise_count(maps[i] & ~maps[near]).sum(1, dtype=np.int64),
            sizes[near] - np.bitwise_count(maps[near] & ~maps[i]).sum(1, dtype=np.int64),
        )
        possible = 100 * most >= percent * (sizes[i] + sizes[near] - most)
        near = near[possible][np.argsort(-most[possible], kind="stable")]
        while len(near):
            other = sets[near[0]]
            at = np.searchsorted(sets[i], other)
            common = int((sets[i][np.minimum(at, len(sets[i]) - 1)] == other).sum())
            if 100 * common >= percent * (len(other) + len(sets[i]) - common):
                found.append((int(ids[i]), int(ids[near[0]])))
                roots[roots == roots[near[0]]] = roots[i]
                near = near[roots[near] != roots[i]]
            else:
                near = near[1:]
    return found


def _tile_links(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within the tiles of rows (tile, candidate, doc_id, label, outside, shingles)."""

    def joined(table: pa.Table) -> pa.Table:
        columns = {n: table[n].to_numpy() for n in ("candidate", "doc_id", "label", "outside")}
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        order = np.argsort(columns["candidate"], kind="stable")
        cuts = np.flatnonzero(np.diff(columns["candidate"][order], prepend=columns["candidate"][order[0]] - 1))
        found = []
        for own in np.split(order, cuts[1:]):
            found += links_in_tile(columns["doc_id"][own], columns["label"][own], columns["outside"][own].astype(bool), [sets[i] for i in own], percent)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.groupBy("tile").applyInArrow(joined, "a long, b long")


def _labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The rows with the component of their document under these links as label."""
    found = connected_components(links).select(F.col("id").alias("doc_id"), F.col("component").alias("found"))
    return rows.join(found, "doc_id", "left").withColumn("label", F.coalesce("found", "doc_id")).drop("found")


def _blocks(rows: DataFrame, tile: int) -> DataFrame:
    """Rows (candidate, doc_id, n_shingles, ...) with the number of blocks that their group needs, and the block of each."""
    sizes = rows.groupBy("candidate").agg(F.ceil(F.sum("n_shingles") / tile).cast("int").alias("blocks"))
    return rows.drop("blocks", "block").join(sizes, "candidate").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))


def links_of_candidates(rows: DataFrame, percent: int = PERCENT, tile: int = TILE_SHINGLES) -> DataFrame:
    """Links (a, b) that connect what is connected within each group of sets.

    ``rows`` has candidate, doc_id, n_shingles, blocks, block and shingles.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("label", F.col("doc_id")).withColumn("outside", F.lit(True))
    total = rows.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)), F.max("blocks")).first()
    small = F.struct(F.lit(None).cast("long").alias("candidate"), F.pmod(F.xxhash64("candidate"), F.lit(-(-total[0] // tile) or 1)).alias("block"))
    own = F.when(F.col("blocks") == 1, small).otherwise(F.struct("candidate", "block"))
    links, _ = stage_table(spark, _tile_links(rows.withColumn("tile", own), percent), "similar-links")
    if (total[1] or 1) == 1:
        return links
    large = rows.where("blocks > 1")
    before = large.count()
    leaders = _labelled(large, links).where("label = doc_id")
    if leaders.count() < before / 2:
        links = links.union(links_of_candidates(_blocks(leaders, tile), percent, tile))
    large, _ = stage_table(spark, _labelled(large, links), "similar-groups")
    sizes = large.groupBy("candidate", "label").agg(F.count("*").alias("n"))
    main = sizes.groupBy("candidate").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    outside = large.join(main, "candidate").where("label <> main").drop("main")
    outside, _ = stage_table(spark, _blocks(outside, tile), "similar-rest")
    asked = outside.groupBy("candidate").agg(F.max("blocks").alias("asked"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1))
    members = large.join(asked, "candidate").withColumn("other", every("asked")).withColumn("outside", F.lit(False))
    members = members.withColumn("tile", F.struct("candidate", F.col("other").alias("ask"), "block"))
    given = large.groupBy("candidate").agg(F.max("blocks").alias("given"))
    outside = outside.join(given, "candidate").withColumn("other", every("given"))
    outside = outside.withColumn("tile", F.struct("candidate", F.col("block").alias("ask"), F.col("other").alias("block")))
    columns = ["tile", "candidate", "doc_id", "label", "outside", "shingles"]
    return links.union(_tile_links(outside.select(columns).union(members.select(columns)), percent))


def similarity_components(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT, tile: int = TILE_SHINGLES
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document with a unique long id.

    Words are runs of non-space characters with A to Z lower-cased; a document
    of fewer than ``words`` words has them all as its one shingle.
    ``component_id`` is the smallest id that links reach.  Null and wordless
    texts have 0 shingles and are alone.  Rows with a null id are left out, and
    other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).where("doc_id is not null")
    profiles, _ = stage_table(spark, shingle_profiles(texts, words), "shingle-profiles")
    same = profiles.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"))
    classes, _ = stage_table(spark, same, "shingle-classes")
    size = (F.coalesce(F.sum("n_shingles"), F.lit(0)), F.count("*"))
    (total, n_documents), (distinct_total, n_classes) = profiles.agg(*size).first(), classes.agg(*size).first()
    classes = classes.drop("n_shingles")

    compared = texts
    if n_documents > COPIES_WORTH_SKIPPING * n_classes:
        total = distinct_total
        compared, _ = by_likely_partner(texts, classes.withColumnRenamed("first_id", "doc_id"), "doc_id")
    shared = rare_repeated_shingles(compared, total, words, percent, tile)
    shared, _ = stage_table(spark, shared.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id"), "rare-shingles")
    first = shared.groupBy("shingle").agg(F.min("doc_id").alias("b"))
    near = connected_components(shared.join(first, "shingle").select(F.col("doc_id").alias("a"), "b"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = pa.array([own.tobytes() for own in shingle_sets(batch.column("text"), words)], pa.binary())
            yield batch.drop_columns(["text"]).append_column("shingles", found)

    near = near.select(F.col("id").alias("doc_id"), F.col("component").alias("candidate")).join(profiles.select("doc_id", "n_shingles"), "doc_id")
    near, _ = stage_table(spark, _blocks(near, tile).select("candidate", "doc_id", "n_shingles", "blocks", "block"), "similar-candidates")
    # A broadcast join drops the other texts before anything is shuffled; a filter in Python would only double each task's workers.
    small = near.count() * CANDIDATE_BYTES <= BROADCAST_BYTES
    candidates = (texts.join(F.broadcast(near), "doc_id") if small else by_likely_partner(texts, near, "doc_id")[0].join(near, "doc_id")).select(*near.columns, "text")
    rows, _ = stage_table(spark, candidates.mapInArrow(sets, "candidate long, doc_id long, n_shingles long, blocks int, block long, shingles binary"), "shingle-sets")
    joined = connected_components(links_of_candidates(rows, percent, tile))

    merged = classes.join(joined.withColumnRenamed("id", "first_id"), "first_id", "left")
    merged = merged.select("set_key", F.coalesce("component", "first_id").alias("component_id"))
    found = profiles.join(merged, "set_key", "left")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", alone.alias("component_id"))
