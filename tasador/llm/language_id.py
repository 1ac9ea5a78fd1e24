"""Language of texts by a string kernel over the letter n-grams that are present.

Two texts are as alike as the share of 1- to 4-grams that both contain (a blended-spectrum
presence kernel, normalized). Kernel ridge regression, one language against the rest, is fitted
through Nystroem landmarks on a bounded sample of labelled rows. As the kernel is linear in the
presence vectors, landmarks and weights fold into one matrix, and scoring a batch of texts is
one product of its presence matrix with that matrix.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.letters import HELD_OUT, fold, grams, letter_blocks

UNDETERMINED = "und"
GRAM_LENGTHS = (1, 2, 3, 4)
#: n-grams are hashed to this many places of a presence vector.
PLACES = 1 << 15
ROWS_AT_ONCE = 128


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # places x languages


def presence(texts: Iterable[str | None]):
    """Yields presence matrices (rows x places) of consecutive rows, scaled to length one."""
    for codes, starts in letter_blocks(texts):
        ends = np.append(starts[1:], len(codes))
        places = [
            ((grams(codes, starts, n) * n * 0x9E3779B97F4A7C1 >> 20) % PLACES).astype(np.int64) for n in GRAM_LENGTHS
        ]
        for first in range(0, len(starts), ROWS_AT_ONCE):
            last = min(first + ROWS_AT_ONCE, len(starts))
            a, b = starts[first], ends[last - 1]
            row = np.repeat(np.arange(last - first), ends[first:last] - starts[first:last]) * PLACES
            matrix = np.zeros((last - first, PLACES), np.float32)
            for place in places:
                matrix.reshape(-1)[row + place[a:b]] = 1
            matrix /= np.sqrt(matrix.sum(axis=1, keepdims=True))
            yield matrix


def scaled_presence(bits: np.ndarray) -> np.ndarray:
    """Presence vectors of length one from rows of packed bits."""
    rows = np.unpackbits(bits, axis=1).astype(np.float32)
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows


def labelled_sample(documents: DataFrame, per_language: int, text: str, lang: str) -> DataFrame:
    """About ``per_language`` random training rows of every language."""
    rows = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & (F.col("__fold") != HELD_OUT))
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}  # one row per language
    if not counts:
        return rows.limit(0)
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    return rows.where(F.rand(seed=7) < share[F.col(lang)])


def fit_languages(
    documents: DataFrame, per_language: int = 400, landmarks: int = 256, ridge: float = 0.01,
    text_column: str = "text", lang_column: str = "lang", id_column: str = "doc_id",
) -> LanguageModel:
    """Fits the model on rows with a language whose id is not held out.

    ``per_language`` bounds the rows that are used of each language; only their presence
    vectors (4 KB each) reach the driver.
    """

    @F.arrow_udf("binary")
    def present(texts: pa.Array) -> pa.Array:
        rows = [np.packbits(row > 0).tobytes() for m in presence(text.as_py() for text in texts) for row in m]
        pa.default_memory_pool().release_unused()  # workers live on, and would keep it
        return pa.array(rows, pa.binary())

    rows = documents.select(text_column, lang_column, fold(F.col(id_column)).alias("__fold"))
    sample = labelled_sample(rows, per_language, text_column, lang_column)
    known = sample.select(F.col(lang_column).alias("lang"), present(text_column).alias("bits")).collect()
    languages = sorted({row.lang for row in known})
    if not languages:
        return LanguageModel([], np.zeros((PLACES, 0), np.float32))
    known.sort(key=lambda row: (row.bits, row.lang))
    known = [known[i] for i in np.random.default_rng(7).permutation(len(known))]
    bits = np.frombuffer(b"".join(row.bits for row in known), np.uint8).reshape(len(known), -1)
    target = np.array([[row.lang == language for language in languages] for row in known], np.float64)
    z = scaled_presence(bits[:landmarks])
    # Full vectors of the sample are large, so they exist for one block of rows at a time.
    kernel = np.concatenate([scaled_presence(bits[i : i + landmarks]) @ z.T for i in range(0, len(bits), landmarks)])
    values, vectors = np.linalg.eigh((z @ z.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])  # inverse square root of the landmark kernel
    mapped = kernel.astype(np.float64) @ whiten
    solved = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ target)
    return LanguageModel(languages, (z.T @ (whiten @ solved)).astype(np.float32))


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of lang_pred and score (0 to 1); ``und`` with score 0 for a text without a letter."""

    @F.arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        values = [m @ model.weights for m in presence(text.as_py() for text in texts)]
        pa.default_memory_pool().release_unused()
        scores = np.concatenate(values) if values else np.zeros((0, len(model.languages)))
        best = scores.argmax(axis=1)
        names = pa.array([model.languages[i] for i in best], pa.string())
        top = np.clip(scores[np.arange(len(best)), best].astype(np.float64), 0, 1)
        return pa.StructArray.from_arrays([names, pa.array(top)], ["lang_pred", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    return F.when(text.rlike(r"\p{L}"), classify(text)).otherwise(none)


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Adds lang_pred and score to every row, replacing columns of these names.

    Null texts and texts without a letter, or a model fitted on no rows, give ``und``. Equal
    texts get equal results; a tie goes to the first language by name.
    """
    found = documents.withColumn("__language", language(F.col(text_column), model))
    return found.withColumns({name: F.col("__language")[name] for name in ("lang_pred", "score")}).drop("__language")
