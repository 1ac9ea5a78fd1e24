"""Benchmark passages in training documents, found through a positional inverted index.

The index holds the document and position of every training word that a test phrase has. Each
phrase starts from its rarest word: its postings, moved back by the word's place in the phrase,
are the possible starts. The second rarest word thins them out, the others confirm them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.llm.components import small_or_shuffled, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Digits, letters a to z and everything beyond ASCII.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
#: Stands after the last word of a document in the index, so that its place is the word count.
END = "\0"
END_TERM = 0


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def phrases_of(items: DataFrame, size: int) -> DataFrame:
    """Rows item_id, phrase (id), words: each run of ``size`` words, or a shorter item whole."""
    listed = items.select("item_id", words(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (size - 1), F.lit(1)))
    runs = listed.select("item_id", "all", F.explode(starts).alias("start"))
    runs = runs.select("item_id", F.slice("all", F.col("start"), size).alias("words"))
    return runs.select("item_id", F.xxhash64(F.array_join("words", " ")).alias("phrase"), "words").distinct()


def index_words(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings term, doc, pos of the documents' words in ``vocabulary``, and of their ends."""
    ended = F.concat(words(F.col("text")), F.array(F.lit(END)))
    placed = documents.select("doc", F.posexplode(ended).alias("pos", "word"))
    return placed.join(small_or_shuffled(vocabulary), "word").select("term", "doc", "pos")


def confirm(starts: DataFrame, postings: DataFrame, terms: DataFrame, first: int, last: int, slop: int) -> DataFrame:
    """The starts at which the terms of rank ``first`` to ``last`` stand in their places too.

    A term may stand up to ``slop`` places off; ``exact`` stays true if none does.
    """
    wanted = terms.where(F.col("rank").between(first, last))
    looked = starts.join(wanted.select("phrase", "term", "offset"), "phrase")
    shifts = F.explode(F.sequence(F.lit(-slop), F.lit(slop))) if slop else F.lit(0)
    looked = looked.withColumn("shift", shifts).withColumn("pos", F.col("start") + F.col("offset") + F.col("shift"))
    place = F.col("offset")  # counted once, though repeated documents have it several times
    in_place = F.count_distinct(F.when(F.col("shift") == 0, place)) if slop else F.count_distinct(place)
    met = looked.join(postings, ["term", "doc", "pos"]).groupBy("phrase", "doc", "start", "length", "exact")
    met = met.agg(F.count_distinct(place).alias("met"), in_place.alias("in_place"))
    needed = F.least("length", F.lit(last)) - (first - 1)
    met = met.where(F.col("met") >= needed).withColumn("exact", F.col("exact") & (F.col("in_place") >= needed))
    return met.select(starts.columns).union(starts.where(F.col("length") < first))


def phrase_words(phrases: DataFrame) -> DataFrame:
    """Rows phrase, length, offset, word, term of phrases (phrase, words)."""
    placed = phrases.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    return stored(placed.withColumn("term", F.xxhash64("word")).distinct(), "phrase-words")


def build_index(documents: DataFrame, placed: DataFrame) -> DataFrame:
    """The stored index of documents (doc, text) for the words of phrases."""
    end = documents.sparkSession.createDataFrame([(END, END_TERM)], "word string, term long")
    return stored(index_words(documents, placed.select("word", "term").union(end).distinct()), "postings")


def find_phrases(postings: DataFrame, placed: DataFrame, slop: int = 0) -> DataFrame:
    """Rows phrase, doc, start, length, exact: every place where a phrase occurs in the index.

    With a ``slop`` also proximity matches are found, in which words stand up to so many places
    off their place relative to the rarest word.
    """
    counts = postings.groupBy("term").count()
    rarest = Window.partitionBy("phrase").orderBy("count", "offset")
    terms = stored(placed.join(counts, "term").withColumn("rank", F.row_number().over(rarest)), "phrase-terms")
    # A phrase with a word that no document has lacks a rank and can't occur.
    whole = terms.groupBy("phrase").agg(F.count("*").alias("found"), F.first("length").alias("length")).where("found = length")
    terms = terms.join(whole.select("phrase"), "phrase", "left_semi")
    first = terms.where("rank = 1").select("phrase", "length", "term", "offset")
    starts = postings.join(small_or_shuffled(first), "term").select(
        "phrase", "doc", (F.col("pos") - F.col("offset")).alias("start"), "length", F.lit(True).alias("exact")
    )
    second = terms.where("rank = 2").select("term").distinct()
    starts = stored(confirm(starts, postings.join(small_or_shuffled(second), "term", "left_semi"), terms, 2, 2, slop), "phrase-starts")
    there = postings.join(small_or_shuffled(starts.select("doc").distinct()), "doc", "left_semi")
    return confirm(starts, there, terms, 3, 2**30, slop)


def find_contamination(documents: DataFrame, items: DataFrame, size: int = 10, slop: int = 0) -> DataFrame:
    """Adds n_words, n_hit, items, near_items and contaminated to every document (doc_id, text and more).

    A word is hit if it lies in an occurrence of ``size`` consecutive words of an item, or
    of a whole shorter item. ``items`` lists the item ids found, sorted as strings. ``near_items``
    lists further items, of which the document has such words only up to ``slop`` places off, as
    after an inserted word; they don't count as hits. Null texts and items have no words. Repeated
    rows get equal results; columns of the five names are replaced.
    """
    key = F.xxhash64("doc_id", "text")
    phrases = stored(phrases_of(items, size), "phrases")
    keyed = documents.select(key.alias("doc"), "text").where("text is not null")
    placed = phrase_words(phrases.select("phrase", "words").distinct())
    postings = build_index(keyed, placed)
    every = stored(
        find_phrases(postings, placed, slop)
        .select("phrase", "doc", "start", (F.col("start") + F.col("length")).alias("end"), "exact").distinct(),
        "occurrences",
    )
    found = every.where("exact")
    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    spans = found.select("doc", "start", "end").distinct()
    hits = spans.withColumn("hit", covered).groupBy("doc").agg(F.sum("hit").alias("n_hit"))

    def named(occurrences: DataFrame, name: str) -> DataFrame:
        rows = occurrences.select("doc", "phrase").distinct().join(phrases.select("phrase", "item_id"), "phrase")
        return rows.groupBy("doc").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias(name))

    lengths = postings.where(F.col("term") == END_TERM).groupBy("doc").agg(F.first("pos").alias("n_words"))
    result = lengths.join(hits.join(named(found, "items"), "doc"), "doc", "left")
    near = named(every.where("not exact"), "near_items") if slop else None
    result = result.join(near, "doc", "left") if slop else result.withColumn("near_items", F.lit(None))
    result = result.withColumnRenamed("doc", "__doc")
    kept = documents.drop("n_words", "n_hit", "items", "near_items", "contaminated").withColumn("__doc", key)
    none = F.array().cast("array<string>")
    return kept.join(result, "__doc", "left").drop("__doc").withColumns(
        {
            "n_words": F.coalesce("n_words", F.lit(0)).cast("long"),
            "n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"),
            "items": F.coalesce("items", none),
            "near_items": F.coalesce(F.array_except(F.col("near_items").cast("array<string>"), F.coalesce("items", none)), none),
            "contaminated": F.coalesce("n_hit", F.lit(0)) > 0,
        }
    )
