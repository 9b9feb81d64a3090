"""Repeated passages found by a distributed suffix sort and cut from later documents.

A byte goes if it is covered by a string of ``LENGTH`` bytes that also starts in
a document with a smaller id. Sorting every suffix would move many times the
input, so only anchored suffixes are sorted. The anchor of a ``LENGTH``-byte
window is the place in it whose next ``GRAM`` bytes have the smallest hash. Equal
windows have equal anchors, and neighbouring windows mostly share one, so a
suffix sorted from its anchor stands for all windows around it. Its key is the
text from the anchor on, followed by the text before it, read backwards. Strings
that fill much of the corpus, such as indentation, are anchors only of windows
that hold nothing else, so no task gets a large share of all suffixes.

Tasks sort the keys of a few megabytes of text into a run, front-code it (a key
stores only what differs from the one before) and send it in parts, dealt by the
hash of the first ``GRAM`` bytes. The receiving tasks merge the runs with a loser
tree, except for suffixes whose first ``GRAM`` bytes occur once and which so have
no partner. The tree knows how many bytes each key shares with the last one put out, lets the
longer common prefix win and compares two keys only behind a prefix that both are
known to share. The common prefixes it finds tell which windows can have a
partner; these are compared by a 64-bit hash of their content.

Within a run, equal keys of several documents are settled at once and only the
smallest document's is sent, so a passage that fills a third of the corpus
reaches its merging task once per run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.tables import read_documents, stored

LENGTH = 50
GRAM = 12
# Bytes before an anchor that its windows can reach.
BEFORE = LENGTH - GRAM
KEY = LENGTH + BEFORE
# Text sorted into one run, and text per merging task, in bytes.
RUN_BYTES = 4_000_000
MERGE_BYTES = 4_000_000
# Text whose anchors are found at a time, in bytes.
ANCHORED_BYTES = 400_000
# A string is frequent if it starts at one in so many places, of which every STRIDE-th is looked at.
FREQUENT = 2000
STRIDE = 16
# Slots of the table of frequent strings, by hash.
SLOTS = 1 << 16
# Suffixes whose windows are compared at a time, at least.
COMPARED = 20_000


class Suffixes(NamedTuple):
    """Anchored suffixes: key, bytes known behind and before the anchor, document and anchor's place."""

    keys: np.ndarray
    behind: np.ndarray
    before: np.ndarray
    doc: np.ndarray
    at: np.ndarray

    def take(self, rows: np.ndarray) -> Suffixes:
        return Suffixes(*(column[rows] for column in self))


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hash of 64-bit integers."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def gram_hash(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash of ``GRAM`` bytes given as eight and four."""
    return mixed(low + high.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def place_hashes(octets: np.ndarray, stride: int = 1) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from every ``stride``-th place on."""
    places = max((len(octets) - GRAM) // stride + 1, 0)
    return gram_hash(np.ndarray(places, "<u8", octets, 0, (stride,)), np.ndarray(places, "<u4", octets, 8, (stride,))) if places else np.empty(0, np.uint64)


def frequent_strings(texts: DataFrame) -> np.ndarray:
    """Table by hash slot: whether the slot belongs to one of the corpus's most frequent strings of ``GRAM`` bytes.

    It only guides the choice of anchors; the repeats found do not depend on it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for octets in joined_texts(batches):
            found, counts = np.unique(place_hashes(octets, STRIDE), return_counts=True)
            # What is frequent overall is so in some of these parts.
            often = counts * 2 * FREQUENT >= counts.sum()
            places = [pa.array([0, *found[often].view(np.int64).tolist()]), pa.array([int(counts.sum()), *counts[often].tolist()])]
            yield pa.RecordBatch.from_arrays([pa.array([True, *[False] * int(often.sum())]), *places], ["all", "string", "count"])

    counted = texts.select("text").mapInArrow(count, "all boolean, string long, count long").groupBy("all", "string").agg(F.sum("count").alias("count"))
    counted = stored(counted, "frequent-strings")
    total = counted.where("all").agg(F.max("count")).first()[0] or 0
    table = np.zeros(SLOTS, bool)
    often = counted.where(~F.col("all") & (F.col("count") * FREQUENT >= total)).select("string").collect()  # at most 2 * FREQUENT
    table[np.array([r.string for r in often], np.int64).view(np.uint64) % np.uint64(SLOTS)] = True
    return table


def joined_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The bytes of some texts at a time."""
    held, size = [], 0
    for batch in batches:
        for text in batch["text"]:
            held.append(text.as_buffer().to_pybytes())
            size += len(held[-1])
            if size > RUN_BYTES:
                yield np.frombuffer(b"".join(held), np.uint8)
                held, size = [], 0
    if size:
        yield np.frombuffer(b"".join(held), np.uint8)


def anchored_suffixes(texts: list[bytes], docs: np.ndarray, frequent: np.ndarray) -> Suffixes:
    """Anchored suffixes of all texts; texts shorter than ``LENGTH`` have none."""
    room = bytes(LENGTH)  # keeps windows from reaching into the next text
    octets = np.frombuffer(room + room.join(texts) + room, np.uint8)
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    start = LENGTH + np.concatenate([[0], np.cumsum(size + LENGTH)[:-1]])
    hashes = place_hashes(octets)
    last = frequent[hashes & np.uint64(SLOTS - 1)].astype(np.uint64) << np.uint64(63)
    least = hashes >> np.uint64(1) & np.uint64(0x7FFFFFFF << 32) | last | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < BEFORE + 1:  # minimum over ever longer spans of places
        step = min(span, BEFORE + 1 - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    windows = np.maximum(size - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(texts)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) + start[owner]
    anchor = anchor[place]
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])[: len(anchor)])
    last = np.append(first[1:], len(anchor))[: len(first)] - 1
    anchor, low, high, owner = anchor[first], place[first], place[last], owner[first]
    behind, before = high + LENGTH - anchor, anchor - low
    keys = np.empty((len(anchor), KEY), np.uint8)
    keys[:, :LENGTH] = octets[anchor[:, None] + np.arange(LENGTH)] * (np.arange(LENGTH) < behind[:, None])
    keys[:, LENGTH:] = octets[anchor[:, None] - 1 - np.arange(BEFORE)] * (np.arange(BEFORE) < before[:, None])
    return Suffixes(keys, behind.astype(np.uint8), before.astype(np.uint8), docs[owner], anchor - start[owner])


def common_prefixes(keys: np.ndarray) -> np.ndarray:
    """Bytes that each key shares with the one before it; none for the first."""
    if not len(keys):
        return np.zeros(0, np.uint8)
    differ = keys[1:] != keys[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), KEY)
    return np.concatenate([[0], shared]).astype(np.uint8)


def sort_run(found: Suffixes, parts: int) -> tuple[np.ndarray, Suffixes, Suffixes]:
    """Part of each suffix and the suffixes, sorted by part and key; and those settled within the run.

    A suffix is settled, as wholly repeated, if the run holds an equal one of a
    smaller document.
    """
    low, high = (np.ascontiguousarray(found.keys[:, at]) for at in (slice(8), slice(8, GRAM)))
    part = (gram_hash(low.view("<u8").ravel(), high.view("<u4").ravel()) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((found.doc, found.keys.view(f"S{KEY}").ravel()))
    order = order[np.argsort(part[order], kind="stable")]
    part, found = part[order], found.take(order)
    new = np.concatenate([[True], (found.keys[1:] != found.keys[:-1]).any(axis=1)])[: len(part)]
    for column in (found.behind, found.before):
        new[1:] |= column[1:] != column[:-1]
    smallest = found.doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    kept = found.doc == smallest
    return part[kept], found.take(kept), found.take(~kept)


def write_part(found: Suffixes) -> bytes:
    """Front-code and compress a sorted part of a run."""
    shared = common_prefixes(found.keys)
    rest = found.keys[np.arange(KEY) >= shared[:, None]]
    docs, doc = np.unique(found.doc, return_inverse=True)
    columns = [shared, found.behind, found.before, np.diff(docs, prepend=0), doc.astype(np.uint32), found.at.astype(np.uint32), rest]
    # Bytes of equal weight side by side compress better.
    octets = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns]
    sizes = np.array([len(shared), len(docs), len(rest)], np.int64).tobytes()
    return zstandard.compress(sizes + b"".join(octets), 3)


def read_part(content: bytes) -> tuple[np.ndarray, Suffixes]:
    """Common prefixes and suffixes of a written part."""
    data = np.frombuffer(zstandard.decompress(content), np.uint8)
    n, n_docs, n_rest = data[:24].view(np.int64)
    at = 24

    def column(size: int, kind: type) -> np.ndarray:
        nonlocal at
        width = np.dtype(kind).itemsize
        octets = data[at : at + size * width].reshape(width, size)
        at += size * width
        return np.ascontiguousarray(octets.T).view(kind).ravel()

    shared, behind, before = (column(n, np.uint8) for _ in range(3))
    docs, doc, place, rest = np.cumsum(column(n_docs, np.int64)), column(n, np.uint32), column(n, np.uint32), column(n_rest, np.uint8)
    keys = np.zeros((n, KEY), np.uint8)
    own = np.arange(KEY) >= shared[:, None]
    keys[own] = rest
    for i in range(int(shared.max(initial=0))):  # a byte not stored is that of the last key that stored it
        source = np.maximum.accumulate(np.where(own[:, i], np.arange(n), 0))
        keys[:, i] = keys[source, i]
    return shared, Suffixes(keys, behind, before, docs[doc], place.astype(np.int64))


def with_partners(read: list[tuple[np.ndarray, Suffixes]]) -> list[tuple[np.ndarray, Suffixes]]:
    """Parts of several runs without the suffixes whose first ``GRAM`` bytes occur only once in all of them."""
    sizes = np.cumsum([len(shared) for shared, _ in read])[:-1]
    heads = np.concatenate([np.ascontiguousarray(found.keys[:, :GRAM]) for _, found in read])
    heads = gram_hash(np.ascontiguousarray(heads[:, :8]).view("<u8").ravel(), np.ascontiguousarray(heads[:, 8:]).view("<u4").ravel())
    order = np.argsort(heads)
    same = heads[order[1:]] == heads[order[:-1]]
    paired = np.zeros(len(heads), bool)
    paired[order[1:]] |= same
    paired[order[:-1]] |= same
    left = []
    for (shared, found), kept in zip(read, np.split(paired, sizes)):
        kept = np.flatnonzero(kept)
        if len(kept):  # a suffix shares with the last one kept what all those between share
            shared = np.minimum.reduceat(shared[: kept[-1] + 1], np.append(0, kept[:-1] + 1))
            left.append((shared, found.take(kept)))
    return left


def merge(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of keys with known common prefixes by a loser tree.

    A run is its keys and the bytes each shares with the one before. Returns the
    number of the run that gives each next key, and the bytes that key shares
    with the one before it.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    sources = [zip(keys, shared) for keys, shared in runs]
    ended = (None, -1)
    current = [next(s, ended) for s in sources] + [ended] * (leaves - len(sources))
    key = [c[0] for c in current]
    # Bytes shared with the last key put out; -1 once a run has ended.
    known = [-1 if k is None else 0 for k in key]
    losers = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs; the loser's ``known`` becomes what it shares with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = key[a][known[a] :], key[b][known[b] :]
        if x == y:
            known[b] = len(key[b])
            return a, b
        differ = int.from_bytes(x) ^ int.from_bytes(y)
        shared = known[a] + len(x) - (differ.bit_length() + 7) // 8
        if x < y:
            known[b] = shared
            return a, b
        known[a] = shared
        return b, a

    def fill(node: int) -> int:
        if node >= leaves:
            return node - leaves
        winner, losers[node] = play(fill(2 * node), fill(2 * node + 1))
        return winner

    winner = fill(1) if leaves > 1 else 0
    order, prefixes = [], []
    while known[winner] >= 0:
        order.append(winner)
        prefixes.append(known[winner])
        key[winner], own = next(sources[winner], ended)
        known[winner] = own
        node = (winner + leaves) // 2
        while node:
            other = losers[node]
            theirs = known[other]
            if own < theirs:
                losers[node], winner, own = winner, other, theirs
            elif own == theirs:
                winner, losers[node] = play(winner, other)
                own = known[winner]
            node //= 2
    return order, prefixes


_TABLE = np.random.default_rng(29).integers(0, 1 << 64, (KEY, 256), np.uint64)


def repeated_windows(found: Suffixes, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every window that also starts in a smaller document.

    ``found`` is sorted by key, ``shared`` holds the common prefixes. A window
    can only be equal to one whose key shares all its bytes behind the anchor,
    and no key shares more than its neighbours do.
    """
    nearest = np.minimum(np.maximum(shared, np.append(shared[1:], 0)), LENGTH).astype(np.int64)
    fewest = LENGTH - np.minimum(nearest, found.behind)
    some = np.flatnonzero(fewest <= found.before)
    found, fewest = found.take(some), fewest[some]
    count = found.before - fewest + 1
    row = np.repeat(np.arange(len(some)), count)
    before = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + fewest[row]
    content = _TABLE[np.arange(KEY), found.keys]
    ahead = np.cumsum(content[:, :LENGTH], axis=1, dtype=np.uint64)
    back = np.cumsum(content[:, LENGTH:], axis=1, dtype=np.uint64)
    back = np.concatenate([np.zeros((len(some), 1), np.uint64), back], axis=1)
    window = mixed(ahead[row, LENGTH - before - 1] + back[row, before]) + before.astype(np.uint64)
    order = np.argsort(window)
    window, doc = window[order], found.doc[row[order]]
    new = np.concatenate([[True], window[1:] != window[:-1]])[: len(window)]
    first = np.minimum.reduceat(doc, np.flatnonzero(new)) if len(doc) else doc
    again = doc > first[np.cumsum(new) - 1]
    return doc[again], found.at[row[order]][again] - before[order][again]


def spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping and touching spans of each document."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    base = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) * (int(end.max()) + 1)  # documents one after another
    reach = np.maximum.accumulate(end + base)
    first = np.flatnonzero(np.concatenate([[True], (start + base)[1:] > reach[:-1]]) | (np.diff(doc, prepend=doc[0]) != 0))
    return doc[first], start[first], (reach - base)[np.append(first[1:], len(doc)) - 1]


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end`` of repeated byte spans in ``docs(doc_id, text)``; spans may overlap."""
    octets = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + octets // MERGE_BYTES

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in suffixes_of_runs(batches, frequent):
            part, found, settled = sort_run(suffixes, parts)
            places = spans(settled.doc, settled.at - settled.before, settled.at + settled.behind)
            edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[: len(part)])
            pieces = [write_part(found.take(slice(a, b))) for a, b in zip(edges, [*edges[1:], len(part)])]
            some = len(places[0]) > 0
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*part[edges].tolist(), *[int(places[0][:1].sum()) % parts] * some], pa.int64()),
                    pa.array([*pieces, *[None] * some], pa.binary()),
                    pa.array([*[None] * len(pieces), *[zstandard.compress(np.stack(places).tobytes())] * some], pa.binary()),
                ],
                ["part", "suffixes", "settled"],
            )

    def merged(frame: pd.DataFrame) -> pd.DataFrame:
        out = [np.frombuffer(zstandard.decompress(s), np.int64).reshape(3, -1) for s in frame["settled"].dropna()]
        read = [read_part(s) for s in frame["suffixes"].dropna()]
        read = with_partners(read) if read else read
        if read:
            order, shared = merge([([*map(bytes, found.keys)], common.tolist()) for common, found in read])
            order, shared = np.array(order), np.array(shared)
            rows = np.empty(len(order), np.int64)
            rows[np.argsort(order, kind="stable")] = np.arange(len(order))
            found = Suffixes(*map(np.concatenate, zip(*(f for _, f in read)))).take(rows)
            read.clear()
            edges = np.append(np.flatnonzero(shared < GRAM), len(order))  # windows on either side differ
            starts = np.arange(0, max(len(order) - COMPARED, 0) + 1, COMPARED)
            edges = np.unique(np.append(edges[np.searchsorted(edges, starts)], len(order)))
            for a, b in zip(edges[:-1], edges[1:]):
                doc, start = repeated_windows(found.take(slice(a, b)), np.concatenate([[0], shared[a + 1 : b]]))
                out.append(np.stack(spans(doc, start, start + LENGTH)))
        places = np.concatenate(out, axis=1) if out else np.zeros((3, 0), np.int64)
        return pd.DataFrame(dict(zip(["doc_id", "start", "end"], spans(*places))))

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    frequent = frequent_strings(texts)
    sent = texts.mapInArrow(runs, "part long, suffixes binary, settled binary")
    return sent.groupBy("part").applyInPandas(merged, "doc_id long, start long, end long")


def suffixes_of_runs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[Suffixes]:
    """Anchored suffixes of about ``RUN_BYTES`` of text, or of one longer text, at a time."""
    texts, ids, size, run, run_size = [], [], 0, [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            texts.append(text.as_buffer().to_pybytes())
            ids.append(doc)
            size += len(texts[-1])
            if size > ANCHORED_BYTES:
                run.append(anchored_suffixes(texts, np.array(ids, np.int64), frequent))
                run_size += size
                texts, ids, size = [], [], 0
            if run_size > RUN_BYTES:
                yield Suffixes(*map(np.concatenate, zip(*run)))
                run, run_size = [], 0
    if texts:
        run.append(anchored_suffixes(texts, np.array(ids, np.int64), frequent))
    if run:
        yield Suffixes(*map(np.concatenate, zip(*run)))


def with_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``repeats``: the repeated spans of its text, or NULL if it has none.

    Rows with a NULL ``doc_id`` or ``text`` have none and repeat nothing; nor do
    different texts under one ``doc_id``, as none of them comes first. Equal
    rows have equal spans.
    """
    texts = docs.select("doc_id", "text")
    hashed = texts.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("a"), F.max(F.xxhash64("text")).alias("b"))
    unclear = stored(hashed.where("a != b").select("doc_id"), "unclear-ids")
    if not unclear.isEmpty():
        texts = texts.join(unclear, "doc_id", "left_anti")
    found = stored(find_repeats(texts), "repeated-spans").withColumnRenamed("doc_id", "repeats_doc")
    lists = found.groupBy("repeats_doc").agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    return docs.join(lists, F.col("doc_id") == F.col("repeats_doc"), "left").drop("repeats_doc")


def remaining(text: str | None, repeats) -> tuple[bytes, int]:
    """Bytes of a text outside ``repeats``, and the number of separate runs removed."""
    content = (text or "").encode()
    if repeats is None or not len(repeats):
        return content, 0
    start, end = (np.array([r[k] for r in repeats], np.int64) for k in ("start", "end"))
    _, start, end = spans(np.zeros(len(start), np.int64), start, end)
    kept = [content[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(content)])]
    return b"".join(kept), len(start)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated bytes cut from ``text``; characters cut in part go as a whole."""
    marked = with_repeats(docs.select("doc_id", "text", F.struct("*").alias("row")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        return pd.Series([remaining(t, r)[0].decode(errors="ignore") for t, r in zip(texts, repeats)], dtype="object")

    text = F.when(F.col("repeats").isNull(), F.col("text")).otherwise(cut(F.col("text").cast("string"), "repeats"))
    return marked.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every row of ``docs(doc_id, text)``.

    ``n_spans`` counts separate removed runs; the digest is that of the bytes
    left. A NULL text counts as empty.
    """
    marked = with_repeats(docs.select("doc_id", "text"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, text, repeats in zip(frame["doc_id"], frame["text"], frame["repeats"]):
                kept, count = remaining(text, repeats)
                size = len((text or "").encode())
                rows.append((doc, size, size - len(kept), count, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]).astype({"doc_id": "Int64"})

    return marked.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "repeats").mapInPandas(digests, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that remain once repeated passages are cut."""
    return repeat_digests(read_documents(spark, data_dir))
