"""Token files: an exact round trip, equal to the tokenizers library, on made-up texts."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasador.llm import token_files as T

#: Made up for the test: odd white space, scripts, special strings, a very long run and repeats.
TEXTS = [
    None, "", " ", "Hello world, it's a test.", "Hello world, it's a test.", "a  b  c\n\n d", "<|endoftext|>",
    "x <|endoftext|><|endoftext|>  y<|endoftext|> z", "　漢字 12½Ⅷ٣ \x1c a\x85b​", "a" * 30_000, "👩‍👩‍👧 naïve ’s ſ",
    "tab\t\ttab \n \n  end   ", " " * 1_200_000 + "x", "the end of the " * 500,
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(tokenizer: str, rows: list[tuple]) -> list[tuple]:
    """Documents in order, with all tokens before each and its own tokens."""
    library, before, out = Tokenizer.from_file(tokenizer), 0, []
    for doc, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc, before, ids))
        before += len(ids)
    return out


@pytest.mark.parametrize("most", [50, 1_000_000])
def test_files_hold_the_librarys_ids_in_order(spark, tokenizer, monkeypatch, tmp_path, most):
    monkeypatch.setattr(T, "BLOCK_IDS", most)
    rows = [(i * 7 % 31, text) for i, text in enumerate(TEXTS)] + [(None, "no id")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("file", F.lit("kept out"))
    T.write_token_files(table.repartition(3), tokenizer, str(tmp_path / "tokens"), end_id=2)
    found = T.read_token_files(spark, str(tmp_path / "tokens"))
    read = [(r.doc_id, r.start, np.frombuffer(r.token_ids, "<u4").tolist()) for r in found.collect()]
    assert sorted(read, key=lambda r: r[1]) == expected(tokenizer, rows)


def test_repeated_ids_and_no_end(spark, tokenizer, tmp_path):
    table = spark.createDataFrame([(1, "b c"), (1, "a"), (1, "a"), (0, None)], "doc_id long, text string")
    T.write_token_files(table, tokenizer, str(tmp_path / "tokens"))
    read = sorted(map(tuple, T.read_token_files(spark, str(tmp_path / "tokens")).collect()), key=lambda r: (r[1], r[0]))
    assert [r[0] for r in read] == [0, 1, 1, 1] and sorted(len(r[2]) for r in read) == [0, 4, 4, 8]
    assert [r[1] for r in read[1:]] == np.cumsum([0, *(len(r[2]) // 4 for r in read[1:3])]).tolist()


def test_empty_table(spark, tokenizer, tmp_path):
    table = spark.createDataFrame([], "doc_id long, text string")
    T.write_token_files(table, tokenizer, str(tmp_path / "tokens"), end_id=2)
    assert T.read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_places_take_as_many_bytes_as_they_need():
    places = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    control, data = T.pack_places(places)
    assert (len(control), len(data)) == (3, 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4 + 1 + 3)
    assert (T.unpack_places(control, data, len(places)) == places).all()


def test_merges_out_of_order_go_to_the_library(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        spec = json.load(file)
    spec["model"]["merges"].reverse()
    text = json.dumps(spec)
    assert T.Encoder(text).ids("some words").tolist() == Tokenizer.from_str(text).encode("some words").ids
