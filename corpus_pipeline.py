"""Prepares a table of documents for training, stage by stage.

Every stage takes (spark, docs, folder), where the folder holds the other tables, and returns the
documents that go on, with the columns they had. The last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.bpe_codec import decode_texts, encode_texts
from tasador.llm.components import stored
from tasador.llm.decontamination import find_contamination
from tasador.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from tasador.llm.line_dedup import remove_repeated_lines
from tasador.llm.queries import tokenizer_path
from tasador.llm.simhash_dedup import keep_one_of_each_group

#: A text less like every known language than this is taken for junk.
MIN_LANGUAGE_SCORE = 0.15


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without a letter and junk go."""
    found = identify_languages(docs, fit_languages(docs))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.where(known).select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that nearly repeat an earlier line."""
    cleaned = remove_repeated_lines(docs, alike=0.8)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs, shingle_words=4, max_distance=4)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_contamination(docs, items, size=10).where("not contaminated").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids, and whether these decode to the text again."""
    coded = decode_texts(encode_texts(docs, tokenizer_path()), tokenizer_path())
    intact = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return coded.withColumn("decodes_to_text", intact).drop("decoded_text")


STAGES = [
    ("language", known_languages),
    ("repeated lines", fresh_lines),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; each result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
