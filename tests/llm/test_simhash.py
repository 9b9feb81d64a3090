"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from tesela.llm import components, simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    out = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and out[b] < out[a]:
                    out[a], changed = out[b], True
    return out


def test_groups_equal_those_of_all_pairs(table):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One two", "one TWO", "ÀÉ x", "\x1c a b c"]
    for _ in range(12):
        base = rnd.choices(words, k=300)
        texts += [" ".join(base)] * 2
        for _ in range(4):
            base = list(base)
            base[rnd.randrange(300)] = "changed"
            texts.append("\t".join(base))
    rows = [(i * 7, t) for i, t in enumerate(texts)]
    rnd.shuffle(rows)
    got = {r.doc_id: r for r in simhash.near_duplicates(table(rows, "doc_id long, text string")).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = smallest_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(rows) - 20


@pytest.mark.parametrize("parities", [1, 5, 11])
def test_every_close_pair_meets_in_a_variant(parities):
    import numpy as np

    rnd = random.Random(parities)
    first = rnd.getrandbits(64)
    near = first
    for b in rnd.sample(range(64), 4):
        near ^= 1 << b
    prints, masks = np.array([first, near, rnd.getrandbits(64)], np.uint64), simhash.ball(2)
    met = [simhash.links_in_variants(prints, t, parities, masks) for t in range(1 << parities)]
    pairs = {(int(a), int(b)) for x, y in met for a, b in zip(x, y)}
    assert pairs == {(0, 1)}


def test_empty_table_gives_no_rows(table):
    assert simhash.near_duplicates(table([], "doc_id long, text string, bits int")).collect() == []


def test_components_of_chains_stars_and_repeats(table):
    rnd = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (201, 200)]
    rnd.shuffle(links)
    got = components.connected_components(table(links + links[:9], "a long, b long")).collect()
    want = {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)} | {201: 200}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
