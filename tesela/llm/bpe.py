"""Byte-level BPE encoding and decoding as a tree reduction.

The tokens of a text are computed for halves and joined. A join only re-encodes
a window around the cut. The window grows until both its edges stand where a
non-space character is followed by white space: no match of the split pattern
crosses such a place, whatever surrounds it, so all tokens outside the window
are those of the whole text. Texts without such places, like one very long
word, are re-encoded as far as the halves reach. Decoding joins the bytes of
token runs up the same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.tables import read_documents

# Split pattern of the public 50k byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters encoded, and tokens decoded, without splitting further.
LEAF = 8192
# A letter, digit or ASCII sign before a blank or line feed.
_EDGE = re.compile(r"(?<=[\w!-~])[ \n]")


def load_ranks(lines: bytes) -> dict[bytes, int]:
    """Token ranks from the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class TreeCodec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, leaf: int = LEAF):
        coder = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._encode, self._leaf = coder.encode_ordinary, leaf
        self._bytes = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``."""
        return self._span(text, 0, len(text))

    def _span(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self._leaf:
            return self._encode(text[start:end])
        cut = (start + end) // 2
        left, right = self._span(text, start, cut), self._span(text, cut, end)
        low, high = self._window(text, start, cut, end)
        kept = len(left) - len(self._encode(text[low:cut]))
        return left[:kept] + self._encode(text[low:high]) + right[len(self._encode(text[cut:high])) :]

    @staticmethod
    def _window(text: str, start: int, cut: int, end: int) -> tuple[int, int]:
        """Nearest stable places before and after ``cut``, or the ends of its halves."""
        reach = 32
        low = high = None
        while low is None or high is None:
            if low is None:
                at = max(start, cut - reach)
                edges = [m.start() for m in _EDGE.finditer(text, at, cut) if m.start() > at]
                low = edges[-1] if edges else start if at == start else None
            if high is None:
                at = min(end, cut + reach)
                edge = _EDGE.search(text, cut + 1, at)
                high = edge.start() if edge else end if at == end else None
            reach *= 4
        return low, high

    def decode(self, ids: list[int]) -> bytes:
        """Bytes that ``ids`` stand for."""
        if len(ids) <= self._leaf:
            return b"".join(map(self._bytes.__getitem__, ids))
        cut = len(ids) // 2
        return self.decode(ids[:cut]) + self.decode(ids[cut:])


def _shipped_codec(spark: SparkSession, vocabulary: str):
    """A function that builds the codec inside a task; the rank file is read once, here."""
    with open(vocabulary, "rb") as f:
        lines = spark.sparkContext.broadcast(f.read())
    return lambda: TreeCodec(load_ranks(lines.value))


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids`` of every row of ``docs(doc_id, text)``; a NULL text has no ids.

    ``vocabulary`` is the path of a rank file on the machine that plans the job.
    """
    codec = _shipped_codec(docs.sparkSession, vocabulary)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec()
        for batch in batches:
            ids = pa.array((coder.encode(t.as_py() or "") for t in batch["text"]), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(rows, f"doc_id {key}, ids array<int>")


def decode_texts(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, content`` of every row of ``tokens(doc_id, ids)``: the bytes its ids stand for."""
    codec = _shipped_codec(tokens.sparkSession, vocabulary)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec()
        for batch in batches:
            content = pa.array((coder.decode(i.as_py() or []) for i in batch["ids"]), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], content], ["doc_id", "content"])

    key = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(rows, f"doc_id {key}, content binary")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row of ``docs(doc_id, text)``.

    The digests cover the decimal ids joined by blanks and the bytes decoded
    from them, so two tokenizations can be compared without storing either. A
    NULL text counts as empty.
    """
    codec = _shipped_codec(docs.sparkSession, vocabulary)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec()
        for batch in batches:
            sizes, written, decoded = [], [], []
            for text in batch["text"]:
                ids = coder.encode(text.as_py() or "")
                sizes.append(len(ids))
                written.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(written, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        rows, f"doc_id {key}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document under the public 50k byte-level vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(read_documents(spark, data_dir), vocabulary)
