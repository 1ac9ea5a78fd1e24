"""Byte-pair encoding and decoding of whole texts through tables of distinct words.

Spark splits the texts into words. Every batch of documents then has a table of its distinct
words: each is encoded once, and the ids are joined back to all positions of the word.
Decoding joins the ids of a text to the table of pieces. Both tables live in the task that
holds the documents, so neither texts nor word positions are shuffled.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.token_counts import Merger, byte_symbols
from tasador.llm.words import (
    distinct_words,
    load_tokenizer,
    positions,
    row_blocks,
    row_offsets,
    special_strings,
    split_words,
    word_blocks,
)

#: Token ids that are put together at once; bounds the memory of a task.
IDS_AT_ONCE = 500_000
#: Words whose ids a task remembers; a full memory starts anew.
REMEMBERED_WORDS = 100_000


class WordEncoder:
    """Encodes distinct words and joins their ids back by position."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        self.merger, self.vocabulary = Merger(spec), spec["model"]["vocab"]
        self.specials = {text: (i,) for text, i in special_strings(spec).items()}
        self.known: dict[str, tuple[int, ...]] = dict(self.specials)

    def ids(self, word: str) -> tuple[int, ...]:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > REMEMBERED_WORDS:
                self.known = dict(self.specials)
            found = tuple(self.vocabulary[piece] for piece in self.merger.merge(word)[1] if piece)
            self.known[word] = found
        return found

    def encode(self, words: pa.ListArray):
        """Yields (ids, row offsets into them) for consecutive blocks of rows."""
        for block in word_blocks(words):
            table, index, offsets = distinct_words(block)
            encoded = [self.ids(word) for word in table]
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
            starts = np.cumsum(lengths) - lengths
            ends = np.concatenate([[0], np.cumsum(lengths[index])])
            yield flat[positions(starts[index], lengths[index])], ends[offsets]


class PieceTable:
    """The bytes of every token id."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        pieces = {i: bytes(of[c] for c in piece) for piece, i in spec["model"]["vocab"].items()}
        pieces |= {i: text.encode("utf-8") for text, i in special_strings(spec).items()}
        self.pieces = pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.large_binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each row; bytes that form no character become U+FFFD."""
        joined = self.pieces.take(pa.array(ids))
        if not len(ids):
            return [b""] * (len(offsets) - 1)
        ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(ids) + 1][offsets]
        data = memoryview(joined.buffers()[2])
        texts = (bytes(data[a:b]) for a, b in zip(ends[:-1], ends[1:]))
        return [text.decode("utf-8", "replace").encode("utf-8") for text in texts]


def encoded(text: Column, tokenizer_json: str) -> Column:
    """The token ids of each text, in order; none for a null or empty text."""
    encoders: list[WordEncoder] = []

    @F.arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(WordEncoder(tokenizer_json))
        blocks = [
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            for ids, ends in encoders[0].encode(words)
        ]
        pa.default_memory_pool().release_unused()  # workers live on, and would keep it
        return pa.concat_arrays(blocks) if blocks else pa.array([], pa.list_(pa.int32()))

    return encode_words(split_words(text, special_strings(json.loads(tokenizer_json))))


def decoded(ids: Column, tokenizer_json: str) -> Column:
    """The text of each array of token ids; an empty text for null or no ids."""
    tables: list[PieceTable] = []

    @F.arrow_udf("string")
    def join_pieces(rows: pa.Array) -> pa.Array:
        if not tables:
            tables.append(PieceTable(tokenizer_json))
        offsets = row_offsets(rows)
        ids, texts = rows.flatten().to_numpy(zero_copy_only=False), []
        for first, last in row_blocks(offsets, IDS_AT_ONCE):
            part = ids[offsets[first] : offsets[last]]
            texts += tables[0].decode(part, offsets[first : last + 1] - offsets[first])
        pa.default_memory_pool().release_unused()
        return pa.array([text.decode("utf-8") for text in texts], pa.string())

    return join_pieces(computed_once(ids))


def computed_once(ids: Column) -> Column:
    """The same ids, in a form that keeps Spark from encoding again for each function of them.

    Python functions applied directly to one another run as one, once for every result.
    """
    return F.coalesce(ids, F.array().cast("array<int>"))


def encode_texts(documents: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """Adds token_ids: the ids of each whole text, special strings as their own ids.

    A null text has an empty array. Each row is encoded on its own, so repeated rows stay;
    a column named token_ids is replaced. An empty table gives an empty table.
    """
    return documents.withColumn("token_ids", encoded(F.col(text_column), load_tokenizer(tokenizer_path)))


def decode_texts(rows: DataFrame, tokenizer_path: str, ids_column: str = "token_ids") -> DataFrame:
    """Adds decoded_text: the text that the ids of each row stand for, special tokens kept."""
    return rows.withColumn("decoded_text", decoded(F.col(ids_column), load_tokenizer(tokenizer_path)))


def little_endian_sha256(ids: Column) -> Column:
    """Lowercase hex digest of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        ends = row_offsets(rows) * 4
        data = memoryview(rows.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes())
        return pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return digest(computed_once(ids))
