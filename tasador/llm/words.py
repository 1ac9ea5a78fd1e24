"""Word arrays for the byte-level tokenizer jobs: split in Spark, handled as Arrow arrays."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The tokenizer's own split: contractions, then letters, numbers and signs with one space
#: before them, then white space. Java needs the Unicode white-space class spelled out.
SPACE = r"\p{IsWhite_Space}"
WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|{SPACE}+(?!{'[^' + SPACE + ']'})|{SPACE}+"
)

#: Words that a task handles at once; bounds its memory. A longer text stands alone.
WORDS_AT_ONCE = 500_000


def load_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text; a few MB that go to the tasks with their code.

    Only byte-level BPE files without a normalizer are supported; others raise ValueError.
    """
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    if spec.get("normalizer"):
        raise ValueError(f"{path} changes the text before splitting it")
    return text


def special_strings(spec: dict) -> dict[str, int]:
    """Added token strings with their ids, longest first, as they are matched in a text."""
    added = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    return dict(sorted(added.items(), key=lambda item: -len(item[0])))


def split_words(text: Column, specials: dict[str, int]) -> Column:
    """The words of a text in order; joined again they give the text. Null gives none.

    Special strings stand as words of their own, and a word never reaches over one.
    """
    if not specials:
        return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    literal = "|".join("\\Q" + s + "\\E" for s in specials)
    # Ordinary stretches are split on their own, so that a word ends before a special string.
    stretches = F.split(F.coalesce(text, F.lit("")), f"(?={literal})|(?<={literal})")
    inside = F.flatten(
        F.transform(
            stretches,
            lambda s: F.when(s.isin(*specials), F.array(s)).otherwise(
                F.regexp_extract_all(s, F.lit(WORD), F.lit(0))
            ),
        )
    )
    plain = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return F.when(F.coalesce(text, F.lit("")).rlike(literal), inside).otherwise(plain)


def positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every (start, length) range, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def row_blocks(offsets: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Consecutive row ranges of about ``most`` positions; a larger row stands alone."""
    blocks, first = [], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        blocks.append((first, last))
        first = last
    return blocks


def row_offsets(rows: pa.ListArray) -> np.ndarray:
    """Where each row's values begin in the flattened array, and where the last one's end."""
    lengths = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def word_blocks(words: pa.ListArray) -> Iterator[pa.ListArray]:
    """A batch in blocks of rows with about WORDS_AT_ONCE words."""
    for first, last in row_blocks(row_offsets(words), WORDS_AT_ONCE):
        yield words.slice(first, last - first)


def distinct_words(words: pa.ListArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of a block, each position's index into them, and row offsets."""
    table = words.flatten().dictionary_encode()
    return table.dictionary.to_pylist(), table.indices.to_numpy(), row_offsets(words)
