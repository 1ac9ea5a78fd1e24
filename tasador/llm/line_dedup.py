"""Near-duplicate lines across documents by an exact set-similarity join.

A line is its set of words. Of lines with equal sets only the first is compared; the others are its
copies. All sets are ordered by the rarity of their words; two sets that are alike enough must share
one of their few rarest words (the prefix). So each first line is sent to its prefix words, and under
each word it is compared with earlier lines. Size, position and a 64-bit
parity signature rule out most pairs; the word sets of the others are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tasador.llm.components import BROADCAST_ROWS, release_shuffles, small_or_shuffled, stored
from tasador.llm.words import positions, row_blocks, row_offsets

#: Words are counted by hash in so many buckets; any count gives a valid order of the words.
COUNT_BITS = 20
#: Bits of the filters that name lines or words to look at; a false hit costs time only.
FILTER_BITS = 23
#: Bytes of text whose words a task holds at once; a longer text stands alone.
BYTES_AT_ONCE = 2_000_000
#: Longer words, in bytes, are hashed one by one.
LONG_WORD = 1_024
#: Unicode white space: bytes that stand alone, and characters of two and three bytes.
BLANKS = [chr(c) for c in (*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
WIDE_BLANKS = {n: [int.from_bytes(b.encode()) for b in BLANKS if len(b.encode()) == n] for n in (2, 3)}
BLANK_BYTES = np.isin(np.arange(256), [ord(b) for b in BLANKS if b.isascii()])
WIDE_BLANK_LEADS = np.isin(np.arange(256), [b.encode()[0] for b in BLANKS if not b.isascii()])
#: A word with more lines than this is compared in several parts.
PART_LINES = 50_000
LINE = "id long, place long"
#: Lines with more words than a signature has bits also have a sketch of so many bits.
SKETCH_BITS = 512
#: Two signatures that differ in more bits than this may belong to unrelated long lines.
SURE_BITS = 14
#: What tells sets of words apart: the sum of their hashes, their size and their parity.
SET = ["whole", "size", "signature"]
EPSILON = 1e-9


def word_sets(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Row and number of each line; line and index of each word; hashes of the distinct words."""
    texts = pc.fill_null(texts, "")
    counts = pc.count_substring(texts, "\n").to_numpy(zero_copy_only=False) + 1
    row = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    # All lines stand in one buffer, a line feed between them.
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], pc.utf8_lower(texts)), "\n")[0].as_buffer()
    data = np.frombuffer(joined, np.uint8)
    starts, ends = word_edges(data)
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    table = pa.array(hash_words(data, starts, ends)).dictionary_encode()
    return row, number, line, table.indices.to_numpy(), table.dictionary.to_numpy()


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 text begin and end; Unicode white space stands between them."""
    ink = np.ones(len(data) + 2, bool)
    ink[0] = ink[-1] = False
    ink[1:-1] = ~BLANK_BYTES[data]
    lead = np.flatnonzero(WIDE_BLANK_LEADS[data])
    lead = lead[lead + 1 < len(data)]
    two = data[lead].astype(np.int32) << 8 | data[lead + 1]
    three = two << 8 | data[np.minimum(lead + 2, len(data) - 1)]
    for codes, found in ((WIDE_BLANKS[2], two), (WIDE_BLANKS[3], three)):
        at = lead[np.isin(found, codes)]
        for step in range(2 if found is two else 3):
            ink[at + step + 1] = False
    edges = np.flatnonzero(ink[1:] != ink[:-1])
    return edges[::2], edges[1::2]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, mixed from eight bytes at a time; equal words have equal hashes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from any place on
    lengths = ends - starts
    hashes = lengths.astype(np.uint64)
    short = np.flatnonzero(lengths <= LONG_WORD)
    done = 0
    while len(short):
        left = np.minimum(lengths[short] - done, 8).astype(np.uint64)
        part = eight[starts[short] + done] & (np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * left))
        mixed = (hashes[short] ^ part) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        hashes[short] = mixed ^ mixed >> np.uint64(32)
        done += 8
        short = short[lengths[short] > done]
    for i in np.flatnonzero(lengths > LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]])
    return hashes


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BYTES_AT_ONCE bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        for first, last in row_blocks(ends, BYTES_AT_ONCE):
            yield batch.slice(first, last - first)
        pa.default_memory_pool().release_unused()  # workers live on, and would keep it


def bucket(values: np.ndarray, bits: int) -> np.ndarray:
    return (values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


def count_by_bucket(table: DataFrame, words_of: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]]) -> np.ndarray:
    """How many of the words found in a table fall in each bucket; the array has a fixed size."""

    def count(batches):
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for words in words_of(batches):
            total += np.bincount(bucket(words, COUNT_BITS), minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), pa.array(total[met])], ["bucket", "n"])

    found = table.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts, rows = np.zeros(1 << COUNT_BITS, np.int32), found.toArrow()
    counts[rows["bucket"].to_numpy()] = np.minimum(rows["n"].to_numpy(), 2**31 - 1)
    return counts


def count_words(documents: DataFrame) -> np.ndarray:
    """How often the words of each bucket stand in the corpus."""

    def words_of(batches):
        for batch in small_batches(batches):
            *_, index, hashes = word_sets(batch.column("text"))
            yield hashes[index]

    return count_by_bucket(documents.select("text"), words_of)


def count_prefixes(lines: DataFrame) -> np.ndarray:
    """How many lines have the words of each bucket in their prefix."""
    return count_by_bucket(lines.select("prefix"), lambda batches: (b.column("prefix").flatten().to_numpy() for b in batches))


def sorted_sets(texts: pa.Array, counts: np.ndarray):
    """Rows, numbers, sizes and offsets of the lines with words, and all their words, rarest first."""
    row, number, line, index, hashes = word_sets(texts)
    order = np.lexsort((hashes, counts[bucket(hashes, COUNT_BITS)]))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    width = max(1, int(len(order)).bit_length())
    keys = np.sort(line.astype(np.int64) << width | rank[index])
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]]
    owner, words = keys >> width, hashes[order[keys & ((1 << width) - 1)]]
    present, first, sizes = np.unique(owner, return_index=True, return_counts=True)
    return row[present], number[present], sizes, first, words


def parity(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A bit for each word of a set, added without carry: sets differ in no fewer words than bits."""
    bits = np.uint64(1) << (words >> np.uint64(58))
    return np.bitwise_xor.reduceat(bits, first) if len(first) else np.zeros(0, np.uint64)


def sketches(words: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """The same parity in SKETCH_BITS bits for lines of over 64 words; an empty list for others."""
    long = np.flatnonzero(sizes > 64)
    owner = np.repeat(np.arange(len(long)), sizes[long])
    place = (words[positions(first[long], sizes[long])] >> np.uint64(20)).astype(np.int64) % SKETCH_BITS
    odd = np.bincount(owner * SKETCH_BITS + place, minlength=len(long) * SKETCH_BITS).astype(np.uint8) & 1
    offsets = np.concatenate([[0], np.cumsum((sizes > 64) * (SKETCH_BITS // 64))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.packbits(odd).view(np.int64)))


def line_sets(documents: DataFrame, counts: np.ndarray, alike: float) -> DataFrame:
    """Rows whole, size, signature, id, place, prefix, sketch: every line with words, and its rarest words."""

    def describe(batches):
        for batch in small_batches(batches):
            ids, marks = batch.column("id").to_numpy(), batch.column("mark").to_numpy()
            row, number, sizes, first, words = sorted_sets(batch.column("text"), counts)
            if not len(sizes):
                continue
            with np.errstate(over="ignore"):
                whole = np.add.reduceat(words * (words >> np.uint64(7) | np.uint64(1)), first)
            prefix = sizes - np.ceil(alike * sizes - EPSILON).astype(np.int64) + 1
            # Sets so small that only an equal set is alike enough need no prefix.
            prefix[(np.floor(sizes / alike + EPSILON) == sizes) & (np.ceil(alike * sizes - EPSILON) == sizes)] = 0
            offsets = pa.array(np.concatenate([[0], np.cumsum(prefix)]), pa.int32())
            rarest = pa.ListArray.from_arrays(offsets, pa.array(words[positions(first, prefix)].view(np.int64)))
            places = marks[row].astype(np.int64) << 32 | number
            columns = [whole.view(np.int64), sizes, parity(words, first).view(np.int64), ids[row], places]
            lists = [rarest, sketches(words, sizes, first)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *lists], [*SET, "id", "place", "prefix", "sketch"])

    return documents.mapInArrow(describe, f"whole long, size long, signature long, {LINE}, prefix array<long>, sketch array<long>")


def split_copies(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored first line of each distinct set of words, and id and place of all later copies.

    Minima are aggregated before any shuffle, so a line with very many copies is no hot spot.
    """
    groups = lines.groupBy(SET).agg(F.min(F.struct("id", "place", "prefix", "sketch")).alias("first"), F.count("*").alias("copies"))
    firsts = stored(groups.select(*SET, "first.*", "copies"), "first-lines")
    repeated = firsts.where("copies > 1").select(*SET, F.col("id").alias("first_id"), F.col("place").alias("first_place"))
    met = lines.select(*SET, "id", "place").join(small_or_shuffled(repeated), SET)
    return firsts, met.where("id != first_id or place != first_place").select("id", "place")


def place_lines(
    lines: DataFrame, counts: np.ndarray, asking: np.ndarray | None = None, wanted: np.ndarray | None = None
) -> DataFrame:
    """A row for each line and prefix word; ``counts`` has the lines under the words of each bucket.

    With the filters ``asking`` (lines) and ``wanted`` (words) only these lines look for partners,
    and only these words have rows.
    """

    def place(batches):
        for batch in batches:
            sizes, signature, ids, places = (batch.column(c).to_numpy() for c in ("size", "signature", "id", "place"))
            asks = np.ones(len(ids), bool) if asking is None else asking[bucket(joined_name(ids, places), FILTER_BITS)]
            first = row_offsets(batch.column("prefix"))
            word = batch.column("prefix").flatten().to_numpy().view(np.uint64)
            line = np.repeat(np.arange(len(ids)), np.diff(first))
            rank, seen = np.arange(len(word)) - first[line], counts[bucket(word, COUNT_BITS)]
            keep = seen > 1
            if wanted is not None:
                keep &= wanted[bucket(joined_name(word.view(np.int64)), FILTER_BITS)]
            word, rank, line, seen = word[keep], rank[keep], line[keep], seen[keep]
            # Lines of a frequent word are dealt to blocks; every two blocks meet under one key.
            blocks = seen // PART_LINES + 1
            own = (ids[line] * 31 + (places[line] & 0xFFFFFFFF)) % blocks
            copy = np.repeat(np.arange(len(word)), blocks)
            other = positions(np.zeros(len(word), np.int64), blocks)
            pair = np.minimum(own[copy], other) * blocks[copy] + np.maximum(own[copy], other)
            key = word[copy] + pair.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            line, rank = line[copy], rank[copy]
            for a in range(0, len(key), 100_000):
                part = line[a : a + 100_000]
                shape = sizes[part] << 32 | asks[part].astype(np.int64) << 31 | rank[a : a + 100_000]
                columns = [key[a : a + 100_000].view(np.int64), ids[part], places[part], shape, signature[part]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "id", "place", "shape", "signature"])

    return lines.mapInArrow(place, f"key long, {LINE}, shape long, signature long")


def earlier_lines(columns: list[np.ndarray], alike: float, all_pairs: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """Later row, earlier row and whether surely alike, among rows sorted by key and order.

    Each line stops at a partner whose signature is as good as sure, unless ``all_pairs``; so a
    group of near copies gives no pairs of all with all. Step k compares every open line with the k-th
    line under its key, for all keys at once.
    """
    key, id_, place, shape, signature = columns
    new = np.concatenate([[True], key[1:] != key[:-1]])
    start = np.flatnonzero(new)[np.cumsum(new) - 1]
    size, asks, rank = shape >> 32, shape >> 31 & 1 == 1, shape & 0x7FFFFFFF
    later, step = np.flatnonzero(~new & asks), 0
    while len(later):
        earlier = start[later] + step
        a, b, i, j = size[later], size[earlier], rank[later], rank[earlier]
        shared = np.ceil(alike / (1 + alike) * (a + b) - EPSILON)
        close = (np.minimum(a - i, b - j) >= shared) & (np.minimum(a, b) >= shared)
        apart = np.bitwise_count((signature[later] ^ signature[earlier]).view(np.uint64))
        close &= apart <= a + b - 2 * shared
        own = (id_[later] == id_[earlier]) & (place[later] == place[earlier])  # a repeated row
        met = close & ~own
        sure = met & (2 * apart <= a + b - 2 * shared) & (apart <= SURE_BITS)
        yield later[met], earlier[met], sure[met]
        step += 1
        left = later if all_pairs else later[~sure]
        later = left[start[left] + step < left]


def candidate_pairs(placed: DataFrame, alike: float, all_pairs: bool) -> DataFrame:
    """Rows id, place, other_id, other_place, sure: lines with an earlier one to verify."""
    names = ["key", "id", "place", "shape", "signature"]

    def compare(batches):
        held: list[np.ndarray] | None = None
        for batch in batches:
            rows = [batch.column(name).to_numpy() for name in names]
            held = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
            full = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if full:  # all but the last key are complete
                yield from pairs([column[:full] for column in held])
                held = [column[full:] for column in held]
        if held is not None and len(held[0]):
            yield from pairs(held)
        pa.default_memory_pool().release_unused()

    def pairs(rows):
        for later, earlier, sure in earlier_lines(rows, alike, all_pairs):
            if len(later):
                columns = [rows[1][later], rows[2][later], rows[1][earlier], rows[2][earlier], sure]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "place", "other_id", "other_place", "sure"])

    ordered = placed.repartition("key").sortWithinPartitions("key", "id", "place")
    return ordered.mapInArrow(compare, f"{LINE}, other_id long, other_place long, sure boolean").distinct()


def compare_sketches(pairs: DataFrame, firsts: DataFrame, alike: float) -> DataFrame:
    """The pairs with ``plausible``: false if the sketches of two long lines rule them out."""
    long = firsts.where("size > 64").select("id", "place", "size", "sketch")
    other = long.select(*(F.col(name).alias(f"other_{name}") for name in long.columns))
    both = pairs.join(long, ["id", "place"], "left").join(other, ["other_id", "other_place"], "left")
    bits = F.zip_with("sketch", "other_sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    apart = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    words = F.col("size") + F.col("other_size")
    most = words - 2 * F.ceil(alike / (1 + alike) * words - EPSILON)
    return both.select(*pairs.columns, F.coalesce(apart <= most, F.lit(True)).alias("plausible"))


def name_filter(values: DataFrame) -> np.ndarray:
    """A fixed-size filter that holds the rows of one or two long columns, and few others."""

    def buckets(batches):
        for batch in batches:
            places = bucket(joined_name(*(column.to_numpy() for column in batch.columns)), FILTER_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(places))], ["bucket"])

    held = np.zeros(1 << FILTER_BITS, bool)
    held[values.mapInArrow(buckets, "bucket long").distinct().toArrow()["bucket"].to_numpy()] = True
    return held


def joined_name(first: np.ndarray, second: np.ndarray | int = 0) -> np.ndarray:
    with np.errstate(over="ignore"):
        return first * np.int64(0x5851F42D4C957F2D) + second


def verify(documents: DataFrame, compared: DataFrame, alike: float) -> DataFrame:
    """The stored later lines with sure and matched (the two sets are alike enough)."""
    pairs = compared.where("plausible")
    lines = pairs.select("id", "place").union(pairs.select("other_id", "other_place")).distinct()
    held = name_filter(lines)

    def fetch(batches):
        for batch in small_batches(batches):
            row, number, line, index, hashes = word_sets(batch.column("text"))
            places = batch.column("mark").to_numpy()[row].astype(np.int64) << 32 | number
            ids = batch.column("id").to_numpy()[row]
            kept = held[bucket(joined_name(ids, places), FILTER_BITS)]
            mine = kept[line]
            lengths = np.bincount(line[mine], minlength=len(row))[kept]
            words = pa.array(hashes[index[mine]].view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), words)
            yield pa.RecordBatch.from_arrays([pa.array(ids[kept]), pa.array(places[kept]), lists], ["id", "place", "words"])

    sets = stored(documents.mapInArrow(fetch, f"{LINE}, words array<long>"), "line-words")
    others = sets.select(F.col("id").alias("other_id"), F.col("place").alias("other_place"), F.col("words").alias("others"))
    both = pairs.join(sets, ["id", "place"]).join(others, ["other_id", "other_place"])
    shared = F.size(F.array_intersect("words", "others"))
    union = F.size(F.array_union("words", "others"))
    judged = both.select("id", "place", "sure", (shared >= alike * union - EPSILON).alias("matched"))
    ruled_out = compared.where("not plausible").select("id", "place", "sure", F.lit(False).alias("matched"))
    return stored(judged.union(ruled_out), "line-matches")


def later_matches(documents: DataFrame, alike: float) -> DataFrame:
    """Rows id, place of all lines with an earlier line at least ``alike`` by Jaccard similarity."""
    firsts, copies = split_copies(line_sets(documents, count_words(documents), alike))
    counts = count_prefixes(firsts)
    release_shuffles(documents.sparkSession)
    pairs = stored(candidate_pairs(place_lines(firsts, counts), alike, False), "line-pairs")
    release_shuffles(documents.sparkSession)
    judged = verify(documents, stored(compare_sketches(pairs, firsts, alike), "compared-lines"), alike)
    release_shuffles(documents.sparkSession)
    matched = judged.where("matched").select("id", "place").distinct()
    # A line that stopped at a partner which failed after all is compared with every line.
    failed = judged.where("sure and not matched").join(matched, ["id", "place"], "left_anti").select("id", "place").distinct()
    if failed.isEmpty():
        return copies.union(matched)
    asking, words = name_filter(failed), firsts.join(failed, ["id", "place"], "left_semi")
    wanted = name_filter(words.select(F.explode("prefix").alias("word")))
    again = candidate_pairs(place_lines(firsts, counts, asking, wanted), alike, True)
    again = stored(again.join(failed, ["id", "place"], "left_semi"), "line-pairs")
    again = stored(compare_sketches(again, firsts, alike), "compared-lines")
    late = verify(documents, again, alike).where("matched").select("id", "place").distinct()
    return copies.union(matched).union(late)


@F.pandas_udf(StringType())
def remaining_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """The texts without the lines whose numbers are listed, in time linear in the lines."""

    def rest(text: str, numbers: np.ndarray) -> str:
        left_out = set(numbers.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in left_out)

    return pd.Series([t if t is None or n is None else rest(t, n) for t, n in zip(texts, gone)], dtype=object)


def remove_repeated_lines(
    documents: DataFrame, alike: float = 0.8, text_column: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Removes every line for which an earlier line has a Jaccard similarity of at least ``alike``.

    Lines are compared as sets of lower-case words, known by 64-bit hashes. Earlier means a smaller
    document id (null first), then a place further up; documents that share an id are ordered by a
    hash of their text. Lines without words stay. Repeated rows (equal id and text) count as one
    document and get equal results. A null text stays null; a document whose lines all go has an
    empty text. All other columns stay, and removed_lines tells how many lines went.
    """
    id_ = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    mark = F.shiftright(F.xxhash64(text_column), 33).cast("int")
    keyed = documents.select(id_.alias("id"), mark.alias("mark"), F.col(text_column).alias("text")).where("text is not null")
    lines = stored(later_matches(keyed, alike), "repeated-lines")
    gone = lines.groupBy(F.col("id").alias("__id"), F.shiftright("place", 32).cast("int").alias("__mark"))
    gone = gone.agg(F.collect_set(F.col("place").bitwiseAND(F.lit(2**32 - 1)).cast("int")).alias("__gone"))
    # Few lines make a small table, so that the texts need no shuffle.
    gone = F.broadcast(gone) if lines.count() <= BROADCAST_ROWS else gone
    rows = documents.withColumns({"__id": id_, "__mark": mark}).join(gone, ["__id", "__mark"], "left")
    kept = remaining_lines(F.col(text_column), F.col("__gone"))
    return rows.withColumns(
        {
            text_column: F.when(F.col("__gone").isNull(), F.col(text_column)).otherwise(kept),
            "removed_lines": F.coalesce(F.size("__gone"), F.lit(0)),
        }
    ).drop("__id", "__mark", "__gone")
