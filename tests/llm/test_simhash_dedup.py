"""SimHash groups against all pairs. All texts here are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tasador.llm.components import connected_components
from tasador.llm.simhash_dedup import fingerprint_text, group_near_duplicates, keep_one_of_each_group, link_fingerprints, shard_links


def smallest_reachable(items: list, linked) -> dict:
    root = {i: i for i in items}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in items:
        for j in items:
            if linked(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in items}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("One two THREE four five six", "a b", "Ünï É", "x\x1fy z\tz  z z"):
        words = [w for w in text.replace("\t", " ").translate({c: c + 32 for c in range(65, 91)}).split(" ") if w]
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
        assert fingerprint_text(text, 4) % 2**64 == bits
    assert fingerprint_text("", 4) == fingerprint_text(" \n", 4) == 0


def test_links_connect_all_close_pairs(spark, monkeypatch):
    monkeypatch.setattr("tasador.llm.simhash_dedup.SHARD_HOMES", 40)
    monkeypatch.setattr("tasador.llm.simhash_dedup.SHARD_ROWS", 100)
    chance = random.Random(3)
    values = {0, 2**64 - 1}
    for _ in range(60):  # chains of fingerprints a few bits apart
        value = chance.getrandbits(64)
        for _ in range(chance.randint(1, 25)):
            values.add(value)
            for _ in range(chance.randint(1, 5)):
                value ^= 1 << chance.randrange(64)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    expected = smallest_reachable(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4)
    links = link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in signed} == expected


def test_dense_groups_are_linked_without_all_pairs():
    values = np.array([1 << b for b in range(64)] + [0, 3 << 40], np.uint64)
    a, b = shard_links(values, len(values), 4)
    assert len(a) < len(values) and set(b.tolist()) | set(a.tolist()) == set(values.tolist())


def test_long_chain_has_one_root(spark):
    links = spark.range(300).selectExpr("(id * 7) % 307 a", "((id + 1) * 7) % 307 b")
    found = connected_components(links).collect()
    assert len(found) == 300 and {r.root for r in found} == {0}


def test_documents(spark):
    story = " ".join(f"word{i}" for i in range(300))
    texts = [None, "", story, story, story + " end", "something quite different from all the others", " \n"]
    rows = [(i + 10, t, "kept") for i, t in enumerate(texts)] + [(12, story, "again"), (None, "no id here at all", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((r.doc_id or 0, r.component_id) for r in group_near_duplicates(table).collect())
    assert found == [(0, None), (10, 10), (11, 10), (12, 12), (12, 12), (13, 12), (14, 12), (15, 15), (16, 10)]
    assert group_near_duplicates(table.limit(0)).count() == 0
    kept = keep_one_of_each_group(table).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 10, 12, 15] and kept[0].fingerprint in ("kept", "again", "x")
