"""Line deduplication against all pairs of lines. All texts here are made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tasador.llm.line_dedup import count_prefixes, count_words, line_sets, place_lines, remove_repeated_lines, small_batches, split_copies, word_sets


def expected(docs):
    """Text by (id, text), comparing every line with all earlier ones."""
    earlier, result = [], {}
    for id_, text in sorted({d for d in docs if d[1] is not None}, key=lambda d: (d[0] is not None, d[0] or 0)):
        kept = []
        for line in text.split("\n"):
            words = set(line.lower().split())
            if not words or all(len(words & w) / len(words | w) < 0.8 for w in earlier):
                kept.append(line)
            if words:
                earlier.append(words)
        result[id_, text] = "\n".join(kept)
    return result


@pytest.mark.parametrize("part_lines", [50_000, 7])
def test_equals_all_pairs(spark, monkeypatch, part_lines):
    monkeypatch.setattr("tasador.llm.line_dedup.PART_LINES", part_lines)
    chance = random.Random(part_lines)
    lines = []
    for _ in range(60):  # families of lines that differ in a few words
        line = [f"w{int(chance.paretovariate(0.6)) % 400}" for _ in range(chance.randint(1, 40))]
        for _ in range(chance.randint(1, 8)):
            lines.append(" ".join(line))
            line = [w if chance.random() < 0.93 else f"v{chance.randrange(99)}" for w in line]
    docs = [(i, "\n".join(chance.choices([*lines, "", "The  Same line", "the same LINE"], k=chance.randint(1, 9)))) for i in range(150)]
    docs += [docs[7], (None, "no id\nw1 w2 w3"), (500, None), (501, ""), (502, "\n\n")]
    table = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id int, text string, place string")
    found, known = remove_repeated_lines(table).collect(), expected(docs)
    assert len(found) == len(docs) and {r.place for r in found} == {"kept"}
    texts = dict(d for d in docs if d[0] is not None) | {None: docs[151][1]}
    for row in found:
        assert row.text == (None if texts[row.doc_id] is None else known[row.doc_id, texts[row.doc_id]]), row.doc_id


def test_long_lines_equal_all_pairs(spark):
    chance, docs = random.Random(3), []
    for family in range(6):
        words = [f"f{family}w{i}" for i in range(chance.randint(60, 220))]
        for share in (0.99, 0.95, 0.91, 0.88, 0.85, 0.7):  # some just above the limit, some just below
            docs.append((len(docs), " ".join(w if chance.random() < share else f"x{chance.random()}" for w in words)))
    found = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in found} == {(i, t) for (i, _), t in expected(docs).items()}


def test_words_are_those_between_white_space():
    chance = random.Random(5)
    signs = [*" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000", "\u200b", "\u00c9", "\u65e5", "B", "c", "x" * 9, "y" * 1500]
    for _ in range(200):
        texts = [None if chance.random() < 0.1 else "".join(chance.choices(signs, k=chance.randint(0, 30))) for _ in range(chance.randint(0, 5))]
        row, number, line, index, hashes = word_sets(pa.array(texts, pa.string()))
        lines = [(i, j, part) for i, text in enumerate(texts) for j, part in enumerate((text or "").split("\n"))]
        words = [(n, word) for n, (_, _, part) in enumerate(lines) for word in part.lower().split()]
        assert list(zip(row.tolist(), number.tolist())) == [(i, j) for i, j, _ in lines]
        assert line.tolist() == [n for n, _ in words]
        assert len({(w, i) for (_, w), i in zip(words, index.tolist())}) == len({w for _, w in words}) == len(hashes)


def test_texts_that_share_an_id(spark):
    rows = [(1, "a b c\nonly here"), (1, "other text\na b c"), (2, "A B C")]
    found = sorted(r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found in (["", "a b c\nonly here", "other text"], ["", "only here", "other text\na b c"])


def test_copies_of_a_line_never_meet_under_one_key(spark):
    rows = [(i, 0, f"one very common line of eight words\nits own line {i} a{i} b{i} c{i}") for i in range(3000)]
    documents = spark.createDataFrame(rows, "id long, mark int, text string")
    firsts, copies = split_copies(line_sets(documents, count_words(documents), 0.8))
    assert firsts.count() == 3001 and copies.count() == 2999
    assert copies.where("id = 0").count() == 0
    placed = place_lines(firsts, count_prefixes(firsts))
    assert placed.where("place = 0").count() <= 8


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_small_batches_keep_all_rows_in_order():
    texts = ["a" * 1_500_000, None, "", "b" * 900_000, "c" * 5_000_000, "d"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    parts = list(small_batches([batch, batch.slice(0, 0)]))
    assert [t for part in parts for t in part.column("text").to_pylist()] == texts
    assert [part.num_rows for part in parts] == [3, 1, 1, 1]
