"""Token counts, encoding and decoding against the tokenizers library on made-up texts."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tasador.llm.bpe_codec import decode_texts, encode_texts, little_endian_sha256
from tasador.llm.token_counts import count_tokens
from tasador.llm.words import load_tokenizer

#: Made up for the test: odd white space, scripts, special strings, runs and repeats.
TEXTS = [
    None, "", " ", "Hello world, it's a test.", "Hello world, it's a test.", "a  b  c\n\n d",
    "<|endoftext|>", "x <|endoftext|><|endoftext|>  y<|endoftext|> z", "　漢字 12½Ⅷ٣ \x1c a\x85b​",
    "aaaaaaaaaaaaaaaaaaaaaaaaa" * 400, "👩‍👩‍👧 naïve ’s ſ", "tab\t\ttab \n \n  end   ", "ab" * 3000 + " " * 999,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, text, "kept", -1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens int")


def test_counts_equal_the_library(table, path):
    library = Tokenizer.from_file(path)
    for row in count_tokens(table, path, limit=100).collect():
        text = TEXTS[row.doc_id] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (expected, len(text.encode()), expected > 100)
        assert row.source == "kept"


def test_ids_equal_the_library_and_decode_to_the_text(table, path):
    library = Tokenizer.from_file(path)
    rows = decode_texts(encode_texts(table, path), path)
    for row in rows.withColumn("digest", little_endian_sha256(rows.token_ids)).collect():
        text = TEXTS[row.doc_id] or ""
        expected = library.encode(text, add_special_tokens=False).ids
        assert row.token_ids == expected and row.decoded_text == text
        assert row.digest == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()


def test_ids_that_split_a_character_decode_to_replacement_marks(spark, path):
    library = Tokenizer.from_file(path)
    ids = library.encode("漢", add_special_tokens=False).ids[:1]
    row = decode_texts(spark.createDataFrame([(ids,), (None,)], "token_ids array<int>"), path).collect()
    assert [r.decoded_text for r in row] == [library.decode(ids, skip_special_tokens=False), ""]


def test_empty_table(table, path):
    none = table.limit(0)
    assert count_tokens(none, path).count() == 0 and encode_texts(none, path).collect() == []


def test_other_tokenizers_are_refused(tmp_path):
    file = tmp_path / "other.json"
    file.write_text('{"model": {"type": "WordPiece"}, "pre_tokenizer": null}')
    with pytest.raises(ValueError):
        load_tokenizer(str(file))
