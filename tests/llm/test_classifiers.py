"""Language and toxicity models on held-out rows. All texts and words are made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasador.llm.language_id import fit_languages, identify_languages
from tasador.llm.letters import HELD_OUT, fold, grams, letter_blocks
from tasador.llm.toxicity import CURVE_FOLD, GRAM_LENGTH, GramTable, fit_toxicity, score_toxicity

SOUNDS = {"xa": ["ka", "to", "mi", "ru"], "yb": ["schl", "eno", "ürt", "ag"], "zc": ["éo", "va", "lli", "qu"]}


def text_in(lang: str, chance: random.Random, words: int) -> str:
    return " ".join("".join(chance.choices(SOUNDS[lang], k=chance.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    chance, rows = random.Random(4), []
    for i in range(900):
        lang, toxic = chance.choice(list(SOUNDS)), i % 5 == 0
        words = text_in(lang, chance, chance.randint(20, 200)).split()
        for _ in range(len(words) // 20 if toxic else 0):
            words[chance.randrange(len(words))] = chance.choice(["grumbolt", "snarkfen"])
        rows.append((i, " ".join(words), lang if i % 7 else None, int(toxic), "kept"))
    odd = [(900, None), (901, ""), (902, "12 -- 34"), (None, "kato mi"), (904, text_in("xa", chance, 60_000))]
    rows += [(i, text, None, None, "kept") for i, text in odd] + [rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, score string")


def test_fold_is_the_checksum_of_the_id(spark):
    found = spark.range(50).select("id", fold(F.col("id")).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 4 for r in found)


def test_held_out_languages(documents):
    rows = identify_languages(documents, fit_languages(documents, per_language=80, landmarks=60)).collect()
    assert len(rows) == documents.count()
    held = [r for r in rows if r.lang and zlib.crc32(str(r.doc_id).encode()) % 4 == HELD_OUT]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.95
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[i].lang_pred for i in (900, 901, 902, None, 904)] == ["und", "und", "und", "xa", "xa"]
    assert all(0 <= r.score <= 1 for r in rows)


def test_held_out_toxicity(documents):
    labels = documents.where("doc_id < 900").select("doc_id", "toxic").union(documents.select(F.lit(None), F.lit(1)).limit(1))
    rows = score_toxicity(documents, fit_toxicity(documents, labels)).collect()
    held = [r for r in rows if r.toxic is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == HELD_OUT]
    assert np.mean([r.toxic == r.predicted for r in held]) > 0.95
    assert len(rows) == documents.count() and all(0 <= r.score <= 1 for r in rows)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[900].score == by_id[901].score < 0.3


def test_every_ngram_counts_in_any_block(spark, documents, monkeypatch):
    labels = documents.where("doc_id < 900").select("doc_id", "toxic")
    model = fit_toxicity(documents, labels)
    train = [r for r in documents.where("doc_id < 900").collect() if zlib.crc32(str(r.doc_id).encode()) % 4 not in (HELD_OUT, CURVE_FOLD)]
    seen = np.unique(np.concatenate([grams(*b, GRAM_LENGTH) for b in letter_blocks([r.text for r in train])]))
    assert model.evidence.where("gram >= 0").count() == len(seen)
    whole = {r.doc_id: r.score for r in score_toxicity(documents, model).collect()}
    monkeypatch.setattr("tasador.llm.toxicity.SCORED_CHARS", 20_000)
    parts = score_toxicity(documents, model).collect()
    assert len(parts) == documents.count() and all(whole[r.doc_id] == r.score for r in parts)


def test_without_any_labelled_row(documents):
    none = documents.where("doc_id = 900")
    assert identify_languages(documents.limit(5), fit_languages(none)).where("lang_pred = 'und'").count() == 5
    model = fit_toxicity(none, none.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    assert {r.score for r in score_toxicity(documents.limit(5), model).collect()} == {0.5}
    assert identify_languages(documents.limit(0), fit_languages(documents)).count() == 0


def test_gram_table_finds_exactly_its_keys():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 50, 5000))
    values, present = GramTable(keys[::2], np.arange(len(keys[::2]), dtype=float)).find(keys)
    assert (present == (np.arange(len(keys)) % 2 == 0)).all() and (values[::2] == np.arange(len(keys[::2]))).all()
