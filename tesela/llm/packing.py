"""Documents packed into fixed-length token sequences by bin completion.

Only lengths matter for packing, and there are at most ``capacity`` different
ones. Spark counts the pieces of each length, a search finds filling patterns
for those counts, and every piece then computes its place from its rank among
the pieces of its length. What reaches the driver is one count per length,
however many documents there are.

The search fills one sequence at a time around the longest piece left. It lists
fillings that no other filling dominates, least waste first, and repeats the
chosen one as often as the counts allow. The first descent is thus a best-fit
solution and the first incumbent; the search then backtracks and drops every
branch whose waste rules out a better total.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tesela.llm.tables import read_documents, stored

CAPACITY = 4096
END_ID = 1
# Fillings tried per sequence, and steps of the search after its first descent.
BRANCHES = 6
SEARCH_STEPS = 20_000
# Pieces of one length that are ranked together, about.
RANKED = 100_000
# Words whose ids a task keeps.
KEPT_WORDS = 500_000


class WordIds(dict):
    """Ids of words as little-endian 32-bit integers, filled as words turn up.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its words in turn. Nor does it join letters, digits
    and signs, so words of ASCII and common accented letters are put together
    from such parts. An apostrophe may start an ending like 's, so words with one
    are not.
    """

    _PLAIN = re.compile("[!-&(-~À-ÖØ-öø-ÿ]*").fullmatch
    _PARTS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+").findall
    # The vocabulary writes each byte as a sign: itself if it is visible in Latin-1, else one from 256 on.
    _HIDDEN = [b for b in range(256) if b < 33 or 126 < b < 161 or b == 173]
    _SIGNS = {b: 256 + i for i, b in enumerate(_HIDDEN)}

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        found = self._parts.get(part)
        if found is None:
            signs = part if part.isascii() else part.encode().decode("latin-1").translate(self._SIGNS)
            found = self._parts[part] = array("I", [t.id for t in self._model.tokenize(signs)]).tobytes()
        return found

    def __missing__(self, word: str) -> bytes:
        if self._PLAIN(word):
            found = b"".join(map(self._part, self._PARTS(word.lower())))
        else:
            found = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > KEPT_WORDS:
            self.clear()
            self._parts.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token pieces of every row of ``docs(doc_id, text)``.

    Returns ``doc_id, piece, start, length, ids``: a document's ids, ``end_id``
    last, cut after every ``capacity`` ids; ``ids`` holds little-endian 32-bit
    integers. ``tokenizer`` is the content of a tokenizer file. A NULL text
    counts as empty and gives ``end_id`` alone.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)
    last = np.array([end_id], "<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(shipped.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                row, piece, ids = [], [], []
                for i, text in enumerate(part["text"]):
                    content = words.encode(text.as_py() or "") + last
                    for k, start in enumerate(range(0, len(content), 4 * capacity)):
                        row.append(i)
                        piece.append(k)
                        ids.append(content[start : start + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(row, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array([k * capacity for k in piece], pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        rows, f"doc_id {key}, piece int, start long, length long, ids binary"
    )


def dominates(a: tuple[int, ...], b: tuple[int, ...]) -> bool:
    """Whether the items of ``b`` (descending) fit, in groups, into the items of ``a``.

    Places each item of ``b`` where it leaves least room, so it may miss a
    domination but never claims a false one.
    """
    room = list(a)
    for item in b:
        fits = [r for r in room if r >= item]
        if not fits:
            return False
        room.remove(min(fits))
        room.append(min(fits) - item)
    return True


def fillings(left: np.ndarray, capacity: int, branches: int = BRANCHES) -> list[tuple[int, ...]]:
    """Undominated fillings around the longest piece left, least waste first."""
    lengths = np.flatnonzero(left)
    longest = int(lengths[-1])

    def best(room: int, used: tuple[int, ...]) -> int:
        """Longest length that still fits into ``room``."""
        at = int(np.searchsorted(lengths, room, "right")) - 1
        while at >= 0 and left[lengths[at]] <= used.count(int(lengths[at])):
            at -= 1
        return int(lengths[at]) if at >= 0 else 0

    def complete(items: tuple[int, ...]) -> tuple[int, ...]:
        """Add what fits, as a pair if two pieces leave less room than the longest one."""
        room = capacity - sum(items)
        while one := best(room, items):
            if one < room:
                smaller = lengths[: np.searchsorted(lengths, room, "right")]
                partner = np.searchsorted(lengths, room - smaller, "right") - 1
                total = np.where(partner >= 0, smaller + lengths[partner], 0)
                at = int(np.argmax(total))
                pair = (int(lengths[partner[at]]), int(smaller[at]))
                if total[at] > one and all(left[x] >= (items + pair).count(x) for x in pair):
                    one, other = max(pair), min(pair)
                    items += (one, other)
                    room -= one + other
                    continue
            items += (one,)
            room -= one
        return tuple(sorted(items, reverse=True))

    first = complete((longest,))
    if sum(first) == capacity and len(first) <= 2 or len(lengths) == 1:
        return [first]
    found = {first}
    at = int(np.searchsorted(lengths, capacity - longest, "right")) - 1
    for x in lengths[max(0, at - branches + 1) : at + 1][::-1].tolist():
        if left[x] > (x == longest):
            found.add(complete((longest, x)))
    ordered = sorted(found, key=lambda f: (-sum(f), len(f), f))
    kept: list[tuple[int, ...]] = []
    for f in ordered:
        if not any(dominates(k[1:], f[1:]) for k in kept):
            kept.append(f)
    return kept[:branches]


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences for ``counts`` pieces of each length: how often each filling is used.

    Stops when the total length proves the solution best or after ``steps``
    further steps; the solution is then the best one found.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    total = int((left * np.arange(capacity + 1)).sum())
    fewest = -(-total // capacity)
    best: list[tuple[int, tuple[int, ...]]] = []
    best_size, waste = None, 0
    chosen: list[tuple[int, tuple[int, ...]]] = []
    open_branches = [iter(fillings(left, capacity))] if total else []
    while open_branches:
        filling = next(open_branches[-1], None) if best_size is None or steps > 0 else None
        if filling is None:
            if best_size is not None and steps <= 0:
                break
            open_branches.pop()
            if chosen:
                times, filling = chosen.pop()
                np.add.at(left, list(filling), times)
                waste -= times * (capacity - sum(filling))
            continue
        lengths, uses = np.unique(filling, return_counts=True)
        times = int((left[lengths] // uses).min())
        more = times * (capacity - sum(filling))
        steps -= best_size is not None
        if best_size is not None and waste + more > (best_size - 1) * capacity - total:
            continue
        left[lengths] -= times * uses
        chosen.append((times, filling))
        waste += more
        if left.any():
            open_branches.append(iter(fillings(left, capacity)))
            continue
        size = sum(t for t, _ in chosen)
        if best_size is None or size < best_size:
            best, best_size = list(chosen), size
        if best_size == fewest:
            break
        open_branches.append(iter(()))
    return best


def slots(patterns: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """Places by length: ranks from ``first`` on fill ``uses`` slots per sequence from ``sequence`` on."""
    rows, taken, sequence = [], {}, 0
    for times, filling in patterns:
        offset = 0
        for length in sorted(set(filling), reverse=True):
            uses = filling.count(length)
            rows.append((length, taken.get(length, 0), uses, sequence, offset))
            taken[length] = taken.get(length, 0) + uses * times
            offset += uses * length
        sequence += times
    columns = ["length", "first", "uses", "sequence", "offset"]
    return pd.DataFrame(rows, columns=columns, dtype="int64").sort_values(["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the search finds.

    ``pieces`` holds ``doc_id, piece, length`` and any further columns, with
    lengths from 1 to ``capacity``; it is read several times and should be
    stored. All its columns are exchanged once, so it should have few.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # A full piece is a sequence of its own and needs no rank.
    counts.pop(capacity, None)
    patterns = pack_lengths(counts, capacity, steps)
    places = spark.sparkContext.broadcast(slots(patterns))
    shared = F.lit(sum(times for times, _ in patterns)).cast("long")
    full = pieces.where(F.col("length") == capacity).select("*", (shared + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    if not counts:
        return full

    parts = spark.createDataFrame([(length, 1 + count // RANKED) for length, count in counts.items()], "length long, parts long")
    part = F.pmod(F.xxhash64("doc_id", "piece"), "parts").alias("part")
    dealt = pieces.join(F.broadcast(parts), "length").select(*pieces.columns, part)  # at most one row per length
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (
        dealt.withColumn("rank", F.row_number().over(within) - 1)
        .join(offsets, ["length", "part"])
        .withColumn("rank", F.col("rank") + F.col("earlier"))
        .select(*pieces.columns, "rank")
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table, length, rank = places.value, length.to_numpy(), rank.to_numpy()
        keys = table["length"].to_numpy() << 48 | table["first"].to_numpy()
        row = table.iloc[np.searchsorted(keys, length << 48 | rank, "right") - 1]
        turn, slot = np.divmod(rank - row["first"].to_numpy(), row["uses"].to_numpy())
        return pd.DataFrame({"sequence_id": row["sequence"].to_numpy() + turn, "offset": row["offset"].to_numpy() + slot * length})

    return ranked.withColumn("place", place("length", "rank")).select(*pieces.columns, "place.*").unionAll(full)


def read_tokenizer(path: str) -> str:
    """Content of a tokenizer file on the machine that plans the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack the token pieces of ``docs``; see :func:`cut_into_pieces` and :func:`pack`.

    A piece keeps its ``ids``, so a sequence is the ids of its pieces in the order
    of ``offset``. ``tokenizer_file`` is a path on the machine that plans the job.
    The pieces are ranked without their ids, which join their places at the end.
    """
    cut = cut_into_pieces(docs, read_tokenizer(tokenizer_file), capacity)
    pieces = stored(cut.withColumn("piece_row", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("piece_row", "doc_id", "piece", "length"), capacity).select("piece_row", "sequence_id", "offset")
    return pieces.join(places, "piece_row").select(*cut.columns, "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens of the public 49k word vocabulary.

    Instead of its ids a piece carries their unsigned CRC-32, ``ids_crc32``.
    """
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = cut_into_pieces(read_documents(spark, data_dir), tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "pieces")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
