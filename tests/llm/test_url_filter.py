"""URL parts and rules, the character model against a plain version, and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tesela.llm import url_filter


def test_parts_and_longest_rules(table):
    cases = [
        ("http://WWW.Shop.ORG/A?b#c", "www.shop.org", "/A", "org/"),
        ("https://example.org/es/1", "example.org", "/es/1", "example.org/es/"),
        ("https://a.example.org/en/12", "a.example.org", "/en/12", "example.org/en/1"),
        ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/"),
        ("https://shop.org?x=/", "shop.org", "", None),
        ("https://shop.com/fr/?u=http://b.org/", "shop.com", "/fr/", "com/fr/"),
        ("//shop.org/a", "", "", None),
        ("a://b://c.org/d", "b:", "//c.org/d", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    urls = table([(i, c[0], "h", 0.5) for i, c in enumerate(cases)], "page_id long, url string, host string, score double")
    found = {r.page_id: r for r in url_filter.judge(urls).collect()}
    assert [(r.host, r.path, r.rule) for r in map(found.get, range(len(cases)))] == [c[1:] for c in cases]
    verdicts = dict(url_filter.RULES[i][::-1] for i in range(len(url_filter.RULES)))
    assert all(r.verdict == verdicts[r.rule] for r in found.values() if r.rule)
    assert all(r.verdict in ("allow", "block") and math.isfinite(r.score) for r in found.values())


def plain_ratio(text: str, allowed: list[str], blocked: list[str]) -> float:
    """The mean log ratio by dictionaries of strings."""
    start, order = "\0" * 6, url_filter.LONGEST
    logs = []
    for urls in (allowed, blocked):
        seen = Counter()
        for url in urls:
            whole = start + url + "\1"
            seen.update(whole[i + 1 - n : i + 1] for i in range(5, len(whole)) for n in range(1, order + 1))
        total = sum(c for s, c in seen.items() if len(s) == 1)
        whole, log = start + text + "\1", 0.0
        for i in range(6, len(whole)):
            share = (seen[whole[i]] + url_filter.PRIOR / 256) / (total + url_filter.PRIOR)
            for n in range(2, order + 1):
                share = (seen[whole[i + 1 - n : i + 1]] + url_filter.PRIOR * share) / (seen[whole[i + 1 - n : i]] + url_filter.PRIOR)
            log += math.log(share)
        logs.append(log)
    return (logs[0] - logs[1]) / (len(text) + 1)


def test_scores_equal_a_plain_model(table, monkeypatch):
    monkeypatch.setattr(url_filter, "SLICE", 50)
    rnd = random.Random(3)
    urls = ["".join(rnd.choice("abc/") for _ in range(rnd.randrange(30))) for _ in range(40)]
    labelled = table([("h" + u, "/" + u, i % 2) for i, u in enumerate(urls)], "host string, path string, allowed int")
    counts = url_filter.count_strings(labelled)
    texts = [f"h{u}/{u}" for u in urls]
    unseen = ["", "ab", "h/abcabc", "x" * 300]
    octets, starts = url_filter.joined(unseen, [""] * len(unseen))
    found = np.add.reduceat(url_filter.log_ratios(octets, counts), starts) / [len(u) + 1 for u in unseen]
    assert found == pytest.approx([plain_ratio(u, texts[1::2], texts[::2]) for u in unseen], rel=1e-6)


def test_unseen_hosts_follow_what_rules_say_of_others(table):
    rnd = random.Random(5)
    good, bad = ["garden", "river", "school", "museum"], ["casino", "jackpot", "betting", "poker"]
    rows = []
    for i in range(1200):
        words = good if i % 2 else bad
        ruled = i % 4 < 2
        host = f"{rnd.choice(words)}{rnd.choice(words)}{i}" + (".fine" if ruled and i % 2 else ".poor" if ruled else ".other")
        rows.append((i, f"http://{host}/{rnd.choice(words)}"))
    judged = url_filter.judge(table(rows, "page_id long, url string"), [("allow", "fine/"), ("block", "poor/")]).where("rule IS NULL").collect()
    right = sum((r.verdict == "allow") == (r.page_id % 2 == 1) for r in judged) / len(judged)
    assert len(judged) == 600 and right > 0.97


def test_no_rows_no_labels_and_long_urls(table):
    assert url_filter.judge(table([], "url string")).collect() == []
    rows = [("http://a.net/" + "long" * 100_000,), ("http://a.net/",), ("http://a.net/",)]
    judged = url_filter.judge(table(rows, "url string")).collect()
    assert [(r.score, r.verdict) for r in judged] == [(0.0, "allow")] * 3
