"""Texts as letter codes: lower case, everything else a single boundary code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A letter's code has ten bits, so that six letters fit in a 64-bit integer. Letters of
#: scripts with over 1,023 letters share codes.
CODE_BITS = 10
BOUNDARY = 0
#: Characters handled at once; a longer text stands alone.
BLOCK_CHARS = 500_000


@lru_cache(maxsize=1)
def code_of_character() -> np.ndarray:
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letters, np.arange(0x110000) % 1023 + 1, BOUNDARY).astype(np.int16)


def letter_blocks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of rows as (codes, start of each row). Every row begins and ends with a boundary."""
    block: list[str] = []
    size = 0
    for text in texts:
        lower = (text or "").lower()
        if block and size + len(lower) > BLOCK_CHARS:
            yield letter_codes(block)
            block, size = [], 0
        block.append(lower)
        size += len(lower) + 2
    if block:
        yield letter_codes(block)


def letter_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer("".join(f"\n{text}\n" for text in texts).encode("utf-32-le", "replace"), np.uint32)
    codes = code_of_character()[points]
    starts = np.cumsum([0] + [len(text) + 2 for text in texts])[:-1]
    keep = np.ones(len(codes), bool)  # the first boundary after each letter, and each row's own
    keep[1:] = (codes[1:] != BOUNDARY) | (codes[:-1] != BOUNDARY)
    keep[starts] = True
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def grams(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each position the code sequence that ends there, packed with its last letter lowest.

    What lies before the start of a row counts as boundaries.
    """
    padded = np.concatenate([np.zeros(length - 1, np.int64), codes.astype(np.int64)])
    packed = np.zeros(len(codes), np.int64)
    for i in range(length):
        packed = (packed << CODE_BITS) | padded[i : i + len(codes)]
    ends = np.append(starts[1:], len(codes))
    for i in range(length - 1):  # so near its start a row would see the one before it
        near = starts[starts + i < ends] + i
        packed[near] &= (1 << CODE_BITS * (i + 1)) - 1
    return packed


def fold(doc_id: Column) -> Column:
    """Remainder by four of the id's CRC-32; remainder 2 is held out. A null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4


HELD_OUT = 2
