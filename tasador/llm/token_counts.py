"""Token counts of texts by byte-pair merging, without producing token ids.

Each distinct word of a batch is merged once: a heap holds its adjacent pairs by merge rank,
a linked list holds its symbols, and the lowest-ranked pair is merged until none is left.
The word's token count is its number of initial symbols minus its merges.
"""

from __future__ import annotations

import heapq
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.words import distinct_words, load_tokenizer, special_strings, split_words, word_blocks

#: Words whose count a task remembers; a full memory starts anew, counts never change.
REMEMBERED_WORDS = 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class Merger:
    """Merges single words under a merge list, and counts their tokens."""

    def __init__(self, spec: dict) -> None:
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.symbols = byte_symbols()
        self.specials = dict.fromkeys(special_strings(spec), 1)
        self.known = dict(self.specials)

    def count(self, word: str) -> int:
        """Tokens of one word; a special string is one token."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > REMEMBERED_WORDS:
                self.known = dict(self.specials)
            found = self.known[word] = self.merge(word)[0]
        return found

    def merge(self, word: str) -> tuple[int, list[str]]:
        """The number of tokens, and the symbols, empty where one went into its left neighbour."""
        piece = [self.symbols[b] for b in word.encode("utf-8")]
        size = count = len(piece)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        ranks, heap = self.ranks, []
        for i in range(size - 1):
            rank = ranks.get((piece[i], piece[i + 1]))
            if rank is not None:
                heap.append((rank, i, piece[i], piece[i + 1]))
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if piece[i] != left or j >= size or piece[j] != right:
                continue  # one of the two symbols has been merged meanwhile
            piece[i], piece[j] = left + right, ""
            count -= 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                rank = ranks.get((piece[i], piece[k]))
                if rank is not None:
                    heapq.heappush(heap, (rank, i, piece[i], piece[k]))
            h = before[i]
            if h >= 0:
                rank = ranks.get((piece[h], piece[i]))
                if rank is not None:
                    heapq.heappush(heap, (rank, h, piece[h], piece[i]))
        return count, piece


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Tokens of each text; null and empty texts have none."""
    spec = json.loads(tokenizer_json)
    counters: list[Merger] = []

    @F.arrow_udf("long")
    def count_words(words: pa.Array) -> pa.Array:
        if not counters:
            counters.append(Merger(json.loads(tokenizer_json)))
        counts = [np.zeros(0, np.int64)]
        for block in word_blocks(words):
            table, index, offsets = distinct_words(block)
            sizes = np.fromiter(map(counters[0].count, table), np.int64, len(table))
            total = np.concatenate([[0], np.cumsum(sizes[index])])
            counts.append(total[offsets[1:]] - total[offsets[:-1]])
        return pa.array(np.concatenate(counts).astype(np.int64))

    return count_words(split_words(text, special_strings(spec)))


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 1024, text_column: str = "text"
) -> DataFrame:
    """Adds n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) to every row.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows are counted each on their
    own; columns that already bear one of the three names are replaced. An empty table gives
    an empty table.
    """
    text = F.col(text_column)
    counted = documents.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
            "n_tokens": token_count(text, load_tokenizer(tokenizer_path)),
        }
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
