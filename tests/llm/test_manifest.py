"""Manifest proofs against a plain version of the tree, and what they detect."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tesela.llm import manifest

SCHEMA = "doc_id long, lang string, text string, place long, hash string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(hashes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest and, per leaf, the digests before and after it on each level."""
    places, paths = list(range(len(hashes))), [[] for _ in hashes]
    while len(hashes) > 1:
        for leaf, place in enumerate(places):
            first = place - place % fanout
            paths[leaf].append(("".join(hashes[first:place]), "".join(hashes[place + 1 : first + fanout])))
            places[leaf] = place // fanout
        hashes = [sha("".join(hashes[i : i + fanout])) for i in range(0, len(hashes), fanout)]
    return hashes[0], paths


def plain_proofs(rows, fanout: int) -> list[tuple]:
    groups = {}
    for doc_id, lang, text, *_ in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, plain_leaf(doc_id, text), doc_id))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = [sorted(groups[g], key=lambda r: r[:3]) for g in names]
    trees = [plain_tree([r[2] for r in rows], fanout) for rows in leaves]
    root, upper = plain_tree([top for top, _ in trees], fanout)
    return [
        (row[3], row[2], top, root, path + up)
        for rows, (top, paths), up in zip(leaves, trees, upper)
        for row, path in zip(rows, paths)
    ]


@pytest.mark.parametrize("fanout", [2, 3, 8])
def test_equals_a_plain_tree(table, fanout):
    rnd = random.Random(fanout)
    rows = [(i * 7, rnd.choice(["en", "en", "en", "é", ""]), rnd.choice(["", "same", None, "ñ" * 5, "t" * 40_000]), i, "h") for i in range(150)]
    rows += [(None, "en", "no id", 1, None), (None, None, None, None, None), (7, "en", "same", 0, "h"), (7, "en", "same", 0, "h"), (5, "zz", "alone", 1, "h")]
    found = manifest.proofs(table(rows, SCHEMA), "doc_id", "lang", ["doc_id", "text"], fanout=fanout)
    got = [
        (r.row.doc_id, r.leaf.hex(), r.subroot.hex(), r.root.hex(), [(p.before.hex(), p.after.hex()) for p in r.path])
        for r in found.collect()
    ]
    assert sorted(got, key=str) == sorted(plain_proofs(rows, fanout), key=str)


def test_a_proof_holds_for_its_row_alone(table):
    rows = [(i, "en" if i % 3 else "fr", f"text {i}", 0, "") for i in range(40)]
    found = manifest.proofs(table(rows, SCHEMA), "doc_id", "lang", ["text"], keep=["text"])
    honest, altered = (manifest.recomputed(manifest.row_digest(text), F.col("path")) == F.col("root") for text in (F.col("row.text"), F.upper("row.text")))
    assert {tuple(r) for r in found.select(honest, altered).collect()} == {(True, False)}


def test_one_row_and_none(table):
    one = manifest.proofs(table([(1, "en", "only", 0, "")], SCHEMA), "doc_id", "lang", ["text"]).first()
    assert one.leaf == one.subroot == one.root and one.path == []
    none = manifest.proofs(table([], SCHEMA), "doc_id", "lang", ["text"])
    assert none.collect() == [] and none.columns == ["row", "leaf", "subroot", "root", "path"]
