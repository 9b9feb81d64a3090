"""Language-model scores from a hashed maximum-entropy model.

The softmax is factored by word class. The most frequent words are classes of
their own, other words are classed by their ending. The class of the next word
is predicted from features of the two classes before it: each one alone (n-gram
and skip) and both together, hashed into a table of weights.

The word within its class follows from two further softmaxes, one with pairs of the
word and the one before it as features, one with pairs of the word and the one two
before. Their mean is taken. A word without features there follows from its count;
what absolute discounting takes from the known words of a class is the probability
of an unknown word. The scores are thus proper probabilities over known words and
one unknown word per class. The number of pairs that are features grows with the
training texts.

Everything the model knows is counted over all training texts. Counts of class
triples, at most ``CLASSES ** 3`` of them, are dealt to tasks that update the
weights by gradient steps on their own contexts; the updates are averaged after
each round. To score, tasks look up frequent words in a vocabulary of bounded
size. Words outside it are rare, hence never hot keys, and meet their counts in
a join.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.tables import kth_largest, read_documents, stored

# The end of a text is a token too. Words hold no blanks, so none is equal to it.
END = b" "
CLASSES = 128
# Classes that hold one frequent word each.
SINGLE_WORDS = 47
# Words that tasks look up themselves, and their length in bytes. Longer words are looked up if they are more than one
# token in ``LONG_WORD_SHARE``; together these have at most that many times the bytes of a mean token.
FREQUENT_WORDS = 1 << 18
FREQUENT_BYTES = 64
LONG_WORD_SHARE = 10_000
WEIGHT_ROWS = 1 << 14
ROUNDS, STEPS, BLOCKS = 4, 25, 8
# Pull of the weights towards zero, in counts.
PRIOR = 2
# How far before a word its partners stand, and what the softmax of each counts for.
PAIR_SHARES = {1: 0.7, 2: 0.3}
# Pairs that are features: at most this many times the square root of the training tokens.
PAIRS = 256
# What is taken from the count of each pair, and the count of expected words added to each context.
PAIR_DISCOUNT, PAIR_PRIOR = 0.9, 1
# Pairs are counted in blocks of about the pairs of so many tokens, and written out by a task after so many pairs.
BLOCK_TOKENS, PAIRS_AT_ONCE = 1_000_000, 2_000_000
# Pairs that a task weighs or indexes at a time.
PAIRS_IN_PART = 1 << 18
# Bits of a word's number in a pair. The largest number stands for any word, those below it for rare words by class.
WORD_BITS = 19
ANY_WORD = (1 << WORD_BITS) - 1
# Texts handled at a time, in characters.
BATCH_CHARS = 2_000_000


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then the end."""
    return [*(text or "").encode().lower().split(), END]


def batches_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Cut record batches so that each holds about ``BATCH_CHARS`` characters at most, or one text."""
    for batch in batches:
        start = chars = 0
        for i, length in enumerate(pc.utf8_length(batch["text"]).to_pylist()):
            chars += length or 0
            if chars > BATCH_CHARS or i + 1 == len(batch):
                part = batch.slice(start, i + 1 - start)
                yield part, part["text"].to_pylist()
                start, chars = i + 1, 0


def count_words(docs: DataFrame) -> DataFrame:
    """``word, count`` over all texts of ``docs(text)``, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "count"])

        found: Counter = Counter()
        for _, texts in batches_of_texts(batches):
            for text in texts:
                found.update(tokens(text))
            if len(found) > 1_000_000:
                yield rows(found)
                found.clear()
        yield rows(found)

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


class Lexicon(NamedTuple):
    """Classes of all words, and counts of the frequent ones."""

    words: list[bytes]
    counts: np.ndarray
    endings: list[bytes]
    total: int  # training tokens
    distinct: int
    discount: float
    class_total: np.ndarray
    class_distinct: np.ndarray


def build_lexicon(counts: DataFrame) -> Lexicon:
    """Class words by their counts; ``counts`` is read several times and should be stored."""
    total, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)
    ).first()
    looked_up = (F.length("word") <= FREQUENT_BYTES) | (F.col("count") * LONG_WORD_SHARE > total)
    if distinct > FREQUENT_WORDS:
        looked_up &= F.col("count") > kth_largest(counts, "count", FREQUENT_WORDS)
    table = counts.where(looked_up | (F.col("word") == F.lit(END))).toArrow()
    order = sorted(zip(table["word"].to_pylist(), table["count"].to_pylist()), key=lambda r: (r[0] != END, -r[1], r[0]))
    single = [w for w, _ in order[: 1 + SINGLE_WORDS]]
    by_ending = counts.where(~F.col("word").isin(single)).groupBy(F.expr("right(hex(word), 6)").alias("ending"))
    sums = by_ending.agg(F.sum("count").alias("total"), F.count("*").alias("distinct"))
    top = sums.orderBy(F.desc("total"), "ending").limit(CLASSES - 2 - SINGLE_WORDS).collect()
    class_total, class_distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for i, (_, count) in enumerate(order[: 1 + SINGLE_WORDS]):
        class_total[i], class_distinct[i] = count, 1
    for i, row in enumerate(top, 1 + SINGLE_WORDS):
        class_total[i], class_distinct[i] = row["total"], row["distinct"]
    class_total[-1], class_distinct[-1] = total - class_total.sum(), distinct - class_distinct.sum()
    return Lexicon(
        [w for w, _ in order], np.array([c for _, c in order], np.int64), [bytes.fromhex(r["ending"]) for r in top],
        total, distinct, (once + 0.5) / (once + 2 * twice + 1), class_total, class_distinct,
    )


class Reader:
    """Numbers and classes of tokens."""

    def __init__(self, lexicon: Lexicon):
        self._number = {w: i for i, w in enumerate(lexicon.words)}
        self._ending = {e: i for i, e in enumerate(lexicon.endings, 1 + SINGLE_WORDS)}
        self._classes = np.array([i if i <= SINGLE_WORDS else self.class_of(w) for i, w in enumerate(lexicon.words)], np.int64)

    def class_of(self, word: bytes) -> int:
        """Class of a word that has none of its own."""
        return self._ending.get(word[-3:], CLASSES - 1)

    def read(self, texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All tokens, where each text starts, and each token's number (-1: not frequent), class and context."""
        found, starts = [], []
        for text in texts:
            starts.append(len(found))
            found += tokens(text)
        number = np.fromiter(map(self._number.get, found, repeat(-1)), np.int64, len(found))
        classes = self._classes[number] if len(self._classes) else np.zeros(len(found), np.int64)
        for i in np.flatnonzero(number < 0).tolist():
            classes[i] = 0 if found[i] == END else self.class_of(found[i])
        before = np.concatenate([[0], classes[:-1]])
        earlier = np.concatenate([[0, 0], classes[:-2]])[: len(classes)]
        starts = np.array(starts)
        earlier[starts] = 0
        return found, starts, number, classes, earlier * CLASSES + before


def hashed(keys: np.ndarray, size: int) -> np.ndarray:
    """Slots of pairs in a table of ``size`` slots, a power of two above one."""
    return keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - size.bit_length())


class Pairs:
    """Features of the softmaxes within classes: weights of pairs, and for each context less the log of its sum."""

    keys: np.ndarray  # in order
    weights: np.ndarray

    @classmethod
    def index(cls, keys: np.ndarray, weights: np.ndarray) -> Pairs:
        pairs = cls()
        pairs.keys, pairs.weights = keys, weights
        return pairs

    @cached_property
    def slots(self) -> np.ndarray:
        """Where in ``keys`` a pair of that slot stands; inverted if several pairs share the slot.

        Larger than the pairs themselves, so each process that looks up pairs makes its own.
        """
        slots = np.zeros(2 << len(self.keys).bit_length(), np.int32)
        parts = [slice(i, i + PAIRS_IN_PART) for i in range(0, len(self.keys), PAIRS_IN_PART)]
        for part in parts:
            own = hashed(self.keys[part], len(slots))
            slots[own] = np.arange(part.start, part.start + len(own))
        for part in parts:
            own = hashed(self.keys[part], len(slots))
            at = slots[own]
            shared = own[np.maximum(at, ~at) != np.arange(part.start, part.start + len(own))]
            slots[shared] = np.minimum(slots[shared], ~slots[shared])
        return slots

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Weights of ``keys``, 0 for pairs that are no features. Only pairs in shared slots need a search."""
        if not len(self.keys):
            return np.zeros(len(keys))
        at = self.slots[hashed(keys, len(self.slots))]
        shared = at < 0
        at = np.where(shared, ~at, at)
        sought = np.flatnonzero(shared & (self.keys[at] != keys))
        at[sought] = np.minimum(np.searchsorted(self.keys, keys[sought]), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.weights[at], 0.0)


def pair_keys(starts: np.ndarray, number: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Tokens that share their class with others, and their pairs at each distance: distance, partner, class, word."""
    words = np.where(number >= 0, number, ANY_WORD - 1 - classes)
    chosen = np.flatnonzero(classes > SINGLE_WORDS)
    place = chosen - starts[np.searchsorted(starts, chosen, "right") - 1]
    own = classes[chosen] << WORD_BITS | words[chosen]
    keys = []
    for distance in PAIR_SHARES:
        partner = np.where(place >= distance, words[chosen - distance], 0)  # before a text stands an end
        keys.append((distance << WORD_BITS | partner) * (CLASSES << WORD_BITS) + own)
    return chosen, keys


def starts_of_runs(values: np.ndarray) -> np.ndarray:
    """Where each value first stands in ``values``, which are in order and not negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def count_pairs(docs: DataFrame, lexicon) -> DataFrame:
    """``pair, count`` of the pairs that occur more than once, and of their contexts with any word.

    Most pairs are rare, so they travel as arrays instead of rows. Those of one
    context meet in one block; the number of blocks grows with the texts.
    """
    blocks = 1 + lexicon.value.total // BLOCK_TOKENS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts(found: list[np.ndarray]) -> pa.RecordBatch:
            pairs = np.concatenate(found)
            found.clear()
            pairs.sort()
            first = starts_of_runs(pairs)
            counts, pairs = np.diff(first, append=len(pairs)).astype(np.int32), pairs[first]
            mixed = (pairs | ANY_WORD).view(np.uint64)
            mixed *= np.uint64(0x9E3779B97F4A7C15)
            mixed >>= np.uint64(32)
            mixed %= np.uint64(blocks)
            block = mixed.astype(np.int64 if blocks > 1 << 16 else np.uint16)
            del first, mixed
            order = np.argsort(block, kind="stable")
            pairs, counts, block = pairs[order], counts[order], block[order]
            first = np.flatnonzero(np.diff(block.astype(np.int64), prepend=-1))
            cuts = list(zip(first.tolist(), [*first[1:].tolist(), len(block)]))
            columns = [pa.array([values[i:j].tobytes() for i, j in cuts], pa.binary()) for values in (pairs, counts)]
            return pa.RecordBatch.from_arrays([pa.array(block[first].astype(np.int64)), *columns], ["block", "pairs", "counts"])

        reader, found, size = Reader(lexicon.value), [], 0
        for _, texts in batches_of_texts(batches):
            _, starts, number, classes, _ = reader.read(texts)
            found += pair_keys(starts, number, classes)[1]
            size += len(found[-1]) * len(PAIR_SHARES)
            if size > PAIRS_AT_ONCE:
                yield parts(found)
                size = 0
        if size:
            yield parts(found)

    def add(group: pa.Table) -> pa.Table:
        pairs, counts = (
            np.concatenate([np.frombuffer(part.as_buffer(), kind) for part in group[name]]) for name, kind in (("pairs", np.int64), ("counts", np.int32))
        )
        order = np.argsort(pairs)
        pairs, counts = pairs[order], counts[order]
        del order
        first = starts_of_runs(pairs)
        pairs, counts = pairs[first], np.add.reduceat(counts, first, dtype=np.int64)
        first = starts_of_runs(pairs | ANY_WORD)
        contexts, sums = pairs[first] | ANY_WORD, np.add.reduceat(counts, first)
        often = counts > 1
        pairs, counts = np.append(pairs[often], contexts[sums > 1]), np.append(counts[often], sums[sums > 1])
        return pa.table({"pair": pairs, "count": counts})

    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, "block long, pairs binary, counts binary")
    return parts.groupBy("block").applyInArrow(add, "pair long, count long")


def train_pairs(counts: DataFrame, lexicon: Lexicon) -> Pairs:
    """Weights of the most frequent pairs in ``counts``, which should be stored.

    The words of a context share no features, so one step from the expected
    counts to those seen reaches the best weights. Tasks take it, each for the
    contexts of its part; only the weights are gathered.
    """
    word = F.col("pair").bitwiseAND(ANY_WORD)
    pairs, most = counts.where(word < ANY_WORD - CLASSES), int(PAIRS * lexicon.total**0.5)
    if pairs.count() > most:
        frequent = F.col("count") > kth_largest(pairs, "count", most)
        pairs, counts = pairs.where(frequent), counts.where(frequent)  # no context is rarer than its pairs
    contexts = counts.where(word == ANY_WORD).select(F.col("pair").alias("context"), F.col("count").alias("size"))
    known = counts.sparkSession.sparkContext.broadcast((lexicon.counts, lexicon.class_total))
    discount = lexicon.discount

    def weigh(group: pa.Table) -> pa.Table:
        keys, seen, size = (group[name].to_numpy() for name in ("pair", "count", "size"))
        among, at = np.unique(keys | ANY_WORD, return_inverse=True)
        word_counts, class_total = known.value
        share = (word_counts[keys & ANY_WORD] - discount) / (class_total[(keys >> WORD_BITS) % CLASSES] + 1)
        wanted = (seen - PAIR_DISCOUNT + PAIR_PRIOR * share) / (size + PAIR_PRIOR)
        others = np.log((1 - np.bincount(at, wanted)) / (1 - np.bincount(at, share)))
        weights = np.append(np.log(wanted / share) - others[at], others)
        return pa.table({"pair": np.append(keys, among), "weight": weights.astype(np.float32)})

    met = pairs.withColumn("context", F.col("pair").bitwiseOR(ANY_WORD)).join(contexts, "context")
    parts = met.groupBy(F.pmod(F.xxhash64("context"), F.lit(1 + most // PAIRS_IN_PART)).alias("part"))
    table = parts.applyInArrow(weigh, "pair long, weight float").orderBy("pair").toArrow()  # at most 2 x ``most`` rows
    known.destroy()
    return Pairs.index(table["pair"].to_numpy(), table["weight"].to_numpy())


def pair_gain(pairs: Pairs, keys: list[np.ndarray]) -> np.ndarray:
    """Log10 of how much more likely words are in their class after the words before them than by count."""
    return np.log10(sum(share * np.exp(pairs.of(k) + pairs.of(k | ANY_WORD)) for share, k in zip(PAIR_SHARES.values(), keys)))


def count_triples(docs: DataFrame, lexicon) -> DataFrame:
    """``context, next, count`` of class triples over all texts; ``lexicon`` is broadcast."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, sums = Reader(lexicon.value), np.zeros(CLASSES**3, np.int64)
        for _, texts in batches_of_texts(batches):
            _, _, _, classes, context = reader.read(texts)
            sums += np.bincount(context * CLASSES + classes, minlength=len(sums))
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some // CLASSES), pa.array(some % CLASSES), pa.array(sums[some])], ["context", "next", "count"])

    triples = docs.select(F.col("text").cast("string")).mapInArrow(count, "context long, next long, count long")
    return triples.groupBy("context", "next").agg(F.sum("count").alias("count"))


def feature_rows(context: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each context: bias, class before, class two before, both."""
    earlier, before = np.divmod(context, CLASSES)
    keys = np.stack([np.zeros_like(context), 1 + before, 1 + CLASSES + earlier, 1 + 2 * CLASSES + context])
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(50)).astype(np.int64) % WEIGHT_ROWS


def log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train(triples: DataFrame) -> np.ndarray:
    """Weights of the class model, from ``triples`` that should be stored."""
    weights = np.zeros((WEIGHT_ROWS, CLASSES), np.float32)
    context = triples.sparkSession.sparkContext

    def update(frame: pd.DataFrame) -> pd.DataFrame:
        """Gradient steps on the contexts of one block: counts seen less counts expected, scaled by the larger."""
        contexts, at = np.unique(frame["context"].to_numpy(), return_inverse=True)
        seen = np.zeros((len(contexts), CLASSES), np.float32)
        seen[at, frame["next"]] = frame["count"]
        rows = feature_rows(contexts.astype(np.uint64))
        order = np.argsort(rows.ravel(), kind="stable")
        touched, first = np.unique(rows.ravel()[order], return_index=True)
        slot, source = np.searchsorted(touched, rows), order % len(contexts)
        own, size = shared.value[touched].copy(), seen.sum(axis=1, keepdims=True)
        counted = np.add.reduceat(seen[source], first)
        for _ in range(STEPS):
            expected = size * np.exp(log_softmax(own[slot].sum(axis=0)))
            wanted = np.add.reduceat(expected[source], first)
            own += (counted - wanted - PRIOR * own) / (4 * np.maximum(counted, wanted) + PRIOR)
        counts = np.add.reduceat(size[source, 0], first)
        return pd.DataFrame({"row": touched, "size": counts.astype(float), "weights": [w.tobytes() for w in own]})

    def average(frame: pd.DataFrame) -> pd.DataFrame:
        """One row of weights from those of all blocks that have updated it."""
        frame = frame.sort_values("row", kind="stable")
        rows, first = np.unique(frame["row"].to_numpy(), return_index=True)
        size = frame["size"].to_numpy()[:, None]
        updated = size.astype(np.float32) * np.frombuffer(b"".join(frame["weights"]), np.float32).reshape(-1, CLASSES)
        means = np.add.reduceat(updated, first, dtype=np.float64) / np.add.reduceat(size, first)
        return pd.DataFrame({"row": rows, "weights": [w.tobytes() for w in means.astype(np.float32)]})

    for _ in range(ROUNDS):
        shared = context.broadcast(weights)
        blocks = triples.groupBy(F.col("context") % BLOCKS).applyInPandas(update, "row long, size double, weights binary")
        means = blocks.groupBy(F.col("row") % BLOCKS).applyInPandas(average, "row long, weights binary")
        for row, content in means.collect():  # at most WEIGHT_ROWS rows
            weights[row] = np.frombuffer(content, np.float32)
        shared.destroy()
    return weights


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of every text of ``docs(doc_id, text)`` under models of those not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: ``n_known`` tokens occur in training texts, which hold
    ``train_tokens``; ``base_score`` is that of add-one word frequencies and
    ``score`` that of the maximum-entropy model. A NULL text counts as empty:
    its only token is the end.
    """
    rows = docs.select("doc_id", F.col("text").cast("string"), held_out.alias("held_out"))
    training = rows.where("NOT held_out")
    counts = stored(count_words(training), "word-counts")
    lexicon = build_lexicon(counts)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(lexicon)
    weights = train(stored(count_triples(training, shared), "class-triples"))
    by_context = sum(weights[rows] for rows in feature_rows(np.arange(CLASSES**2, dtype=np.uint64)))
    table = context.broadcast(log_softmax(by_context).astype(np.float32).ravel() / np.float32(np.log(10)))
    del weights, by_context
    pairs = context.broadcast(train_pairs(stored(count_pairs(training, shared), "word-pairs"), lexicon))
    discount, smallest = lexicon.discount, float(np.log10(lexicon.total + lexicon.distinct + 1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, reader = shared.value, Reader(shared.value)
        base, within = np.log10(known.counts + 1.0), np.log10(known.counts - discount)
        unknown, scale = np.log10(discount * known.class_distinct + 1), np.log10(known.class_total + 1)

        def added_up(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
            found, starts, number, classes, ahead = reader.read(texts)
            rare = np.flatnonzero(number < 0)
            by_class = table.value[ahead * CLASSES + classes] - scale[classes]
            chosen, keys = pair_keys(starts, number, classes)
            by_class[chosen] += pair_gain(pairs.value, keys)
            by_word = np.where(number < 0, 0.0, within[number]) if len(within) else np.zeros(len(found))
            by_count = np.where(number < 0, 0.0, base[number]) if len(base) else np.zeros(len(found))
            size = np.diff(np.append(starts, len(found)))
            digests = np.array([int.from_bytes(hashlib.blake2b((t or "").encode(), digest_size=8).digest(), "little", signed=True) for t in texts])
            owner = np.repeat(np.arange(len(texts)), size)[rare]
            one = np.concatenate([np.arange(len(texts)), owner])
            blank = np.zeros(len(rare))
            # A text's own row joins with nothing: its key starts with a blank. It holds what frequent words add up to.
            keys = [END + b"%d" % d for d in digests.tolist()] + [found[i] for i in rare.tolist()]
            return pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(one)),
                    batch["held_out"].take(pa.array(one)),
                    pa.array(digests[one]),
                    pa.array(keys, pa.binary()),
                    pa.array(np.concatenate([size, np.zeros(len(rare), np.int64)])),
                    pa.array(np.concatenate([np.add.reduceat((number >= 0).astype(np.int64), starts), np.zeros(len(rare), np.int64)])),
                    pa.array(np.concatenate([np.add.reduceat(by_count, starts), blank])),
                    pa.array(np.concatenate([np.add.reduceat(by_class + by_word, starts), blank])),
                    pa.array(np.concatenate([np.zeros(len(texts)), unknown[classes[rare]]])),
                ],
                ["doc_id", "held_out", "digest", "word", "n_tokens", "n_known", "base", "score", "unknown"],
            )

        # A call leaves none of its arrays behind for the next texts.
        for batch, texts in batches_of_texts(batches):
            yield added_up(batch, texts)

    key = docs.schema["doc_id"].dataType.simpleString()
    parts = rows.mapInArrow(
        sums,
        f"doc_id {key}, held_out boolean, digest long, word binary, n_tokens long, n_known long, base double, score double, unknown double",
    )
    met = parts.join(counts, "word", "left")
    found = met.groupBy("doc_id", "held_out", "digest").agg(
        F.count_if(F.col("n_tokens") > 0).alias("rows"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.col("count").isNotNull().cast("long")).alias("n_known"),
        F.sum(F.col("base") + F.coalesce(F.log10(F.col("count") + 1), F.lit(0.0))).alias("base"),
        F.sum(F.col("score") + F.coalesce(F.log10(F.col("count") - discount), F.col("unknown"))).alias("score"),
    )
    # Repeated rows were added up; each gets its share.
    found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    share = {c: F.col(c) / F.col("rows") for c in ("n_tokens", "n_known", "base", "score")}
    return found.select(
        "doc_id", "held_out", share["n_tokens"].cast("long").alias("n_tokens"), share["n_known"].cast("long").alias("n_known"),
        F.lit(lexicon.total).cast("long").alias("train_tokens"),
        (share["base"] - share["n_tokens"] * smallest).alias("base_score"), share["score"].alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; every seventh, by a checksum of its id, is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return score(read_documents(spark, data_dir), held_out)
