"""Benchmark passages against a brute-force search. All texts here are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tasador.llm.decontamination import build_index, find_contamination, find_phrases, phrase_words


def words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, size):
    own, hit, met = words(text), set(), set()
    for item, passage in items:
        parts = words(passage)
        for i in range(max(1, len(parts) - size + 1)) if parts else ():
            phrase = parts[i : i + size]
            for at in range(len(own) - len(phrase) + 1):
                if own[at : at + len(phrase)] == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    met.add(str(item))
    return len(own), len(hit), sorted(met), bool(hit)


def test_equals_brute_force(spark):
    chance = random.Random(5)
    make = lambda n: " ".join(chance.choice("a b c d É é x1 The".split()) for _ in range(n))
    items = [(i, make(chance.randint(1, 9))) for i in range(12)] + [(12, None), (13, ""), (2, "a-b, C"), (None, "d d d d")]
    docs = [(i, make(chance.randint(0, 60)), "kept", -1) for i in range(60)]
    docs += [(60, None, "kept", -1), (61, "", "kept", -1), (3, "a b c d a b c", "again", -1), docs[5], (None, "A b\nC d", "no id", -1)]
    table = spark.createDataFrame(docs, "doc_id int, text string, phrase string, n_hit int")
    found = find_contamination(table, spark.createDataFrame(items, "item_id int, text string"), 4).collect()
    assert len(found) == len(docs)
    known = [(i, t) for i, t in items if i is not None]
    for row in found:
        n, hit, met, any_ = expected(row.text, items, 4)
        assert (row.n_words, row.n_hit, row.contaminated) == (n, hit, any_), row
        assert row["items"] == expected(row.text, known, 4)[2]
    assert {r.phrase for r in found} == {"kept", "again", "no id"}


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "red very green blue"), (3, "blue x y red z green")], "doc long, text string")
    phrase = spark.createDataFrame([(7, ["red", "green", "blue"])], "phrase long, words array<string>")
    placed = phrase_words(phrase)
    index = build_index(docs, placed)
    near = {r.doc: r.exact for r in find_phrases(index, placed, slop=1).groupBy("doc").agg(F.max("exact").alias("exact")).collect()}
    assert near == {1: True, 2: False}
    assert [r.doc for r in find_phrases(index, placed).collect()] == [1]


def test_passages_with_a_word_more_or_less_are_near(spark):
    passage = "the quick brown fox jumps over one lazy old dog"
    docs = [(1, passage), (2, passage.replace("jumps", "jumps right")), (3, passage.replace("over ", "") + " x"), (4, "one lazy old dog jumps")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([("a", passage), ("b", "lazy old dog"), ("c", "one old")], "item_id string, text string")
    found = {r.doc_id: (r["items"], r.near_items, r.n_hit) for r in find_contamination(table, items, 10, slop=1).collect()}
    assert found == {1: (["a", "b"], ["c"], 10), 2: (["b"], ["a", "c"], 3), 3: (["b"], ["c"], 3), 4: (["b"], ["c"], 3)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_contamination(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in find_contamination(docs, items.limit(0)).collect()] == [0]
