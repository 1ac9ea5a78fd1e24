"""Files of token ids for training: compact, in document order, and quick to read.

Documents are spread over files by ranges of their ids, and every file is a series of blocks. A
block lists its distinct token ids from the most to the least frequent; each token is written as
its place in that list, in as few bytes as the place needs. The byte counts of four tokens stand
in one control byte, apart from the data, so that a lookup per control byte decodes four at once.
Blocks are rows of a Parquet table: Spark commits them whole, and any Parquet reader opens them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasador.llm.token_counts import byte_symbols
from tasador.llm.words import load_tokenizer, special_strings

#: Token ids of a block; a longer document makes a longer one.
BLOCK_IDS = 1_000_000
#: How byte-level tokenizers split a text into words. Of several blanks, the last goes to the next
#: word; a text without two blanks in a row does not need that rule, and is searched faster without.
WORD = r" ?\p{L}+| ?\p{N}+|'(?:[sdmt]|ll|ve|re)| ?[^\s\p{L}\p{N}]+|\s+"
WORD_OR_BLANKS = WORD.removesuffix(r"\s+") + r"\s+(?!\S)|\s+"
BLANKS = re.compile(r"\s\s")

BLOCK = "file int, before long, doc_ids array<long>, sizes array<int>, ids array<int>, control binary, data binary"

#: For each control byte, which of the 16 bytes of four little-endian integers are in the data.
KEPT_BYTES = (np.arange(4) <= (np.arange(256)[:, None, None] >> np.arange(0, 8, 2)[:, None]) % 4).reshape(256, 16)


def pack_places(places: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned integers; zeros fill up the last four."""
    whole = np.pad(places.astype("<u4"), (0, -len(places) % 4))
    more = sum((whole >= 1 << bits).astype(np.uint8) for bits in (8, 16, 24))  # bytes after the first
    control = (more.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), whole.view(np.uint8).reshape(-1, 16)[KEPT_BYTES[control]].tobytes()


def unpack_places(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The integers again."""
    kept = KEPT_BYTES[np.frombuffer(control, np.uint8)]
    whole = np.zeros(kept.shape, np.uint8)
    whole[kept] = np.frombuffer(data, np.uint8)
    return whole.reshape(-1).view("<u4")[:count]


class Encoder:
    """Token ids of whole texts, as the tokenizers library gives them for the same file.

    A faster library encodes with the file's vocabulary as merge ranks, which needs merges in the
    order of their ids. The tokenizers library takes files without that order, and the rare texts
    with more than about a million blanks in a row.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer_json = tokenizer_json
        spec = json.loads(tokenizer_json)
        vocabulary, specials = spec["model"]["vocab"], special_strings(spec)
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        made = [vocabulary[left + right] for left, right in merges]
        of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        ranks = {bytes(of[c] for c in piece): i for piece, i in vocabulary.items() if piece not in specials}
        self.ordered = made == sorted(set(made))
        self.plain, self.full = (
            tiktoken.Encoding("file", pat_str=words, mergeable_ranks=ranks, special_tokens=specials)
            for words in (WORD, WORD_OR_BLANKS)
        )

    @cached_property
    def library(self) -> Tokenizer:
        library = Tokenizer.from_str(self.tokenizer_json)
        library.no_padding()
        library.no_truncation()
        return library

    def ids(self, text: str) -> np.ndarray:
        if self.ordered:
            try:
                return (self.full if BLANKS.search(text) else self.plain).encode_to_numpy(text, allowed_special="all")
            except ValueError:  # the search for blanks ran out of space
                pass
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """The encoder of a file, built once per worker process."""
    return Encoder(tokenizer_json)


def block_row(file: int, before: int, docs: list[int | None], tokens: list[np.ndarray]) -> pa.RecordBatch:
    """One block: its documents and their tokens, numbered by how often they occur in it."""
    ids = np.concatenate(tokens)
    counts = np.bincount(ids)
    listed = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    place = np.zeros(len(counts), np.uint32)
    place[listed] = np.arange(len(listed))
    row = (file, before, docs, [len(t) for t in tokens], listed, *pack_places(place[ids]))
    types = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], [f.split()[0] for f in BLOCK.split(", ")])


def write_token_files(
    documents: DataFrame, tokenizer_path: str, path: str, end_id: int | None = None,
    id_column: str = "doc_id", text_column: str = "text",
) -> None:
    """Writes the token ids of all whole texts to a new folder, in ascending order of their ids.

    ``end_id`` ends every document if given. A null text has no other tokens. Null ids come first;
    documents with the same id follow one another by a hash of their texts. An empty table gives
    an empty folder. ``spark.sql.shuffle.partitions`` sets the number of files.
    """
    tokenizer, end = load_tokenizer(tokenizer_path), np.array([] if end_id is None else [end_id], np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, size, docs, tokens = 0, 0, [], []
        for batch in batches:
            for file, doc, text in zip(*(batch.column(c) for c in ("file", "id", "text"))):
                docs.append(doc.as_py())
                tokens.append(np.concatenate([encoder(tokenizer).ids(text.as_py() or ""), end]))
                size += len(tokens[-1])
                if size >= BLOCK_IDS:
                    yield block_row(file.as_py(), before, docs, tokens)
                    before, size, docs, tokens = before + size, 0, [], []
        if docs:
            yield block_row(file.as_py(), before, docs, tokens)

    files = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    order = ["id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(files, *order).sortWithinPartitions(*order)
    ordered.withColumn("file", F.spark_partition_id()).mapInArrow(encode, BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows doc_id, start, token_ids: every document with the number of ids in all before it.

    The ids are binary, as little-endian unsigned 32-bit integers, which ``numpy.frombuffer`` reads.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    length = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    files = blocks.groupBy("file").agg(F.max(F.col("before") + length).alias("size"))  # one row per file
    starts = files.select("file", (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = batch.slice(row, 1)
                start, control, data = (block.column(c)[0].as_py() for c in ("start", "control", "data"))
                docs, sizes, ids = (block.column(c).flatten() for c in ("doc_ids", "sizes", "ids"))
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                found = ids.to_numpy()[unpack_places(control, data, ends[-1])]
                tokens = pa.Array.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer(ends * 4), pa.py_buffer(found.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([docs, pa.array(start + ends[:-1].astype(np.int64)), tokens], ["doc_id", "start", "token_ids"])

    placed = blocks.join(F.broadcast(starts), "file").withColumn("start", F.col("before") + F.col("start"))
    return placed.select("start", "doc_ids", "sizes", "ids", "control", "data").mapInArrow(decode, "doc_id long, start long, token_ids binary")
