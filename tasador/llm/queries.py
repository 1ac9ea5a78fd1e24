"""Jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.bpe_codec import decode_texts, encode_texts, little_endian_sha256
from tasador.llm.decontamination import find_contamination
from tasador.llm.language_id import fit_languages, identify_languages
from tasador.llm.letters import HELD_OUT, fold
from tasador.llm.line_dedup import remove_repeated_lines
from tasador.llm.personal_data import find_personal_spans
from tasador.llm.secret_scan import find_secret_spans
from tasador.llm.simhash_dedup import group_near_duplicates
from tasador.llm.spans import count_kind, joined_spans
from tasador.llm.token_counts import count_tokens
from tasador.llm.token_files import read_token_files, write_token_files
from tasador.llm.toxicity import fit_toxicity, score_toxicity
from tasador.llm.vector_search import search_neighbours
from tasador.session import work_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def encode_and_decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the decoded text."""
    path = tokenizer_path()
    ids = encode_texts(documents(spark, folder).select("doc_id", "text"), path)
    return decode_texts(ids, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        little_endian_sha256(F.col("token_ids")).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    rows = documents(spark, folder).select("doc_id", "text")
    return count_tokens(rows, tokenizer_path()).drop("text")


def span_digests(rows: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: base spans counted by kind, their digest, and all spans as text."""
    base = joined_spans(F.filter(spans, lambda s: s.base))
    return rows.select(
        "doc_id",
        *(count_kind(F.col(spans), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        joined_spans(F.col(spans)).alias("spans"),
    )


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: emails, IP addresses, cards and phones, and the places of all personal data."""
    rows = find_personal_spans(documents(spark, folder).select("doc_id", "text"))
    return span_digests(rows, "personal_data", ("email", "ip", "card", "phone"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: assigned secrets, access keys and hex keys, and the places of all secrets."""
    rows = find_secret_spans(documents(spark, folder).select("doc_id", "text"))
    return span_digests(rows, "secrets", ("assign", "access", "hex"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its predicted language, fitted on documents that are not held out."""
    rows = documents(spark, folder)
    found = identify_languages(rows.select("doc_id", "text"), fit_languages(rows))
    return found.select("doc_id", (fold(F.col("doc_id")) == HELD_OUT).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score, fitted on labelled documents that are not held out."""
    rows = documents(spark, folder).select("doc_id", "text")
    model = fit_toxicity(rows, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(rows, model).select(
        "doc_id", (fold(F.col("doc_id")) == HELD_OUT).alias("held_out"), "score", "predicted"
    )


def document_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash and the smallest document id of its group of near copies."""
    found = group_near_duplicates(documents(spark, folder), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words repeat benchmark passages of ten words, and of which items.

    Items are near if the document has ten of their words in order with a word more or less between.
    """
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = find_contamination(documents(spark, folder).select("doc_id", "text"), items, size=10, slop=1)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "near_items",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier line of any document."""
    return remove_repeated_lines(documents(spark, folder), alike=0.8)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, read back from files of token ids: its place, its tokens and their checksum."""
    path = work_path(spark, "token-files")
    write_token_files(documents(spark, folder), tokenizer_path(), path, end_id=2)
    tokens = (F.octet_length("token_ids") / 4).cast("long")
    return read_token_files(spark, path).select("doc_id", "start", tokens.alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
