"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range.
Whether a hash is kept depends on the hash alone, so sketches of different texts
are samples of the same shingles: the sketch of two texts together is the union
of theirs, and the share of one sketch found in another estimates how much of a
text another contains, even if one is far longer. Everything here is an
expression over DataFrame columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# A sketch keeps one hash in 2 ** KEEP_BITS; with fewer, texts of a dozen words often share none.
KEEP_BITS = 1


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def sketch(text: Column, words: int = SHINGLE_WORDS, keep_bits: int = KEEP_BITS) -> Column:
    """Ascending kept hashes of the lower-cased text's shingles, as ``array<bigint>``.

    Kept hashes are below ``2 ** 32``. A text with fewer than ``words`` words is
    one shingle, as is an empty or NULL one. If no hash is kept, the sketch
    holds the smallest one, which lies above, so that short texts can still be
    told apart.
    """
    tokens = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")

    def hashes(t: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(t) - words + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(t, i, words)), 32 - keep_bits))

    def kept(found: Column) -> Column:
        low = F.filter(found, lambda h: h < 1 << 32)
        return _let(low, lambda x: F.when(F.size(x) > 0, F.array_sort(F.array_distinct(x))).otherwise(F.array(F.array_min(found))))

    return _let(_let(tokens, hashes), kept)


def merged(a: Column, b: Column) -> Column:
    """Sketch of the shingles of two texts together."""
    both = F.array_sort(F.array_union(a, b))
    return _let(both, lambda x: F.when(x[0] < 1 << 32, F.filter(x, lambda h: h < 1 << 32)).otherwise(F.slice(x, 1, 1)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share, from 0 to 1, of the smaller text's shingles that the larger one contains."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def written(found: Column) -> Column:
    """A sketch as text: its hashes as hexadecimal numbers separated by blanks."""
    return F.array_join(F.transform(found, lambda h: F.lower(F.hex(h))), " ")
