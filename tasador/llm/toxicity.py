"""Toxicity of texts by two Kneser-Ney letter models, one of toxic and one of ordinary texts.

Each model gives a letter's probability after the letters before it. Both back off to the same
continuation counts, so an expression that neither class has shown often adds little. A text's
evidence is the difference of its toxic and ordinary log-likelihoods, normalized by length: over
the whole text and over its most toxic stretches. A logistic curve, fitted on labelled rows that
the models have not seen, turns it into a score.

The models are a table of all n-grams, which may outgrow any task. Texts are dealt to blocks, and a
join fetches the evidence of the n-grams that each block has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tasador.llm.components import small_or_shuffled, stored
from tasador.llm.letters import CODE_BITS, HELD_OUT, fold, grams, letter_blocks
from tasador.llm.line_dedup import FILTER_BITS, bucket, joined_name, name_filter

GRAM_LENGTH = 5
DISCOUNT = 0.75
#: Lengths of the stretches whose highest evidence counts.
STRETCHES = (8, 16, 40)
#: The training rows of this fold fit the logistic curve, those of the others the counts.
CURVE_FOLD = 3
#: Characters of the texts that are scored together; a longer text stands alone.
SCORED_CHARS = 16_000_000
#: Bound on the rows that fit the logistic curve.
MAX_CURVE_ROWS = 20_000


class GramTable:
    """Numbers by n-gram in an open-addressing table, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.zeros(1 << self.bits, np.float32)
        place = self.places(keys)
        while len(keys):
            free = self.keys[place] == -1
            self.keys[place[free]] = keys[free]  # of several n-grams for one place, one stays
            stored = self.keys[place] == keys
            self.values[place[stored]] = values[stored]
            keys, values, place = keys[~stored], values[~stored], (place[~stored] + 1) % len(self.keys)

    def places(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key (0 if absent) and whether it is present."""
        place = self.places(keys)
        met = self.keys[place]
        present = met == keys
        values = np.where(present, self.values[place], np.float32(0))
        open_ = np.flatnonzero(~present & (met != -1))
        while len(open_):
            place[open_] = (place[open_] + 1) % len(self.keys)
            met = self.keys[place[open_]]
            hit = met == keys[open_]
            values[open_[hit]] = self.values[place[open_[hit]]]
            present[open_[hit]] = True
            open_ = open_[~hit & (met != -1)]
        return values, present


@dataclass(frozen=True)
class ToxicityModel:
    evidence: DataFrame  # gram, value: of n-grams that a class has shown, and of any other letter after a context
    curve: np.ndarray  # intercept and weights of the logistic curve


def count_grams(labelled: DataFrame) -> DataFrame:
    """Rows gram, toxic, ordinary: how often each n-gram stands in texts of either class."""

    def count(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) > 0
            texts = batch.column("text").to_pylist()
            for label in (0, 1):
                for codes, starts in letter_blocks([t for t, y in zip(texts, toxic) if y == label]):
                    found, times = np.unique(grams(codes, starts, GRAM_LENGTH), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array(times * label), pa.array(times * (1 - label))],
                        ["gram", "toxic", "ordinary"],
                    )

    counts = labelled.select("text", "toxic").mapInArrow(count, "gram long, toxic long, ordinary long")
    return counts.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def unseen_after(context):
    """The name of any other letter after a context, among the n-grams."""
    return -1 - context


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Rows gram, value: log-probability differences, toxic less ordinary, of seen n-grams and of unseen letters."""
    classes = ("toxic", "ordinary")
    grams_ = counts.withColumn("context", F.shiftright("gram", CODE_BITS))
    grams_ = grams_.withColumn("suffix", F.col("gram").bitwiseAND(F.lit((1 << CODE_BITS * (GRAM_LENGTH - 1)) - 1)))
    contexts = grams_.groupBy("context").agg(
        *(F.sum(c).alias(f"{c}_total") for c in classes), *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in classes)
    )
    backoff = {c: F.when(F.col(f"{c}_total") > 0, DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_total")).otherwise(1.0) for c in classes}
    suffixes = grams_.groupBy("suffix").agg(F.count("*").alias("continuations"))
    suffixes = suffixes.withColumn("shorter", F.shiftright("suffix", CODE_BITS))
    shorter = suffixes.groupBy("shorter").agg(F.sum("continuations").alias("all"))
    shared = suffixes.join(shorter, "shorter").select("suffix", (F.col("continuations") / F.col("all")).alias("shared"))
    log = {
        c: F.log(F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.greatest(f"{c}_total", F.lit(1)) + backoff[c] * F.col("shared"))
        for c in classes
    }
    seen = grams_.join(contexts, "context").join(shared, "suffix").select("gram", (log["toxic"] - log["ordinary"]).cast("float").alias("value"))
    unseen = (F.log(backoff["toxic"]) - F.log(backoff["ordinary"])).cast("float")
    return seen.union(contexts.select(unseen_after(F.col("context")).alias("gram"), unseen.alias("value")))


def evidence(texts: list[str | None], known: GramTable) -> np.ndarray:
    """Rows of the length-normalized evidence: whole text, then the best stretch of each length."""
    rows = []
    for codes, starts in letter_blocks(texts):
        gram = grams(codes, starts, GRAM_LENGTH)
        value, present = known.find(gram)
        missing = np.flatnonzero(~present)
        value[missing] = known.find(unseen_after(gram[missing] >> CODE_BITS))[0]
        upto = np.concatenate([[0], np.cumsum(value, dtype=np.float64)])
        ends = np.append(starts[1:], len(codes))
        row_start = np.repeat(starts, ends - starts)
        features = [(upto[ends] - upto[starts]) / (ends - starts)]
        for length in STRETCHES:
            begin = np.maximum(np.arange(1, len(codes) + 1) - length, row_start)
            features.append(np.maximum.reduceat(upto[1:] - upto[begin], starts) / length)
        rows.append(np.stack(features, axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, 1 + len(STRETCHES)))


def packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpacked(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all()


def with_evidence(documents: DataFrame, known: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds __x, the evidence of each text by the n-grams ``known`` (gram, value)."""
    chars = documents.agg(F.sum(F.char_length(text_column))).first()[0] or 0
    # Equal rows get equal blocks, so that a repeated task deals them as before.
    block = F.pmod(F.xxhash64(F.to_json(F.struct(*documents.columns))), F.lit(chars // SCORED_CHARS + 1))
    held = name_filter(known.select("gram"))

    def pack(batches):
        for batch in batches:
            block, rows = batch.column("__block").to_numpy(), batch.drop_columns(["__block"])
            for b in np.unique(block):
                part = packed(rows.filter(pa.array(block == b)))
                yield pa.RecordBatch.from_arrays([pa.array([b]), pa.array([part], pa.binary())], ["block", "rows"])
            pa.default_memory_pool().release_unused()  # workers live on, and would keep it

    def ask(parts: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)]
        for rows in parts["rows"]:
            for part in letter_blocks(unpacked(rows.as_py())[text_column].to_pylist()):
                gram = np.unique(grams(*part, GRAM_LENGTH))
                gram = np.concatenate([gram, np.unique(unseen_after(gram >> CODE_BITS))])
                found.append(gram[held[bucket(joined_name(gram), FILTER_BITS)]])
        asked = np.unique(np.concatenate(found))
        pa.default_memory_pool().release_unused()
        return pa.table({"block": pa.array(np.full(len(asked), parts["block"][0].as_py()), pa.int64()), "gram": asked})

    def weigh(parts: pa.Table, values: pa.Table) -> pa.Table:
        table = GramTable(values["gram"].to_numpy(), values["value"].to_numpy())
        rows = pa.concat_tables([unpacked(part.as_py()) for part in parts["rows"]])
        x = evidence(rows[text_column].to_pylist(), table)
        pa.default_memory_pool().release_unused()
        return rows.append_column("__x", pa.array(x.tolist(), pa.list_(pa.float64())))

    dealt = documents.withColumn("__block", block).mapInArrow(pack, "block long, rows binary").repartition("block")
    asked = dealt.groupBy("block").applyInArrow(ask, "block long, gram long")
    answers = asked.join(known, "gram").select("block", "gram", "value")
    schema = StructType([*documents.schema, StructField("__x", ArrayType(DoubleType()))])
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(weigh, schema)


def logistic(x: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(curve[0] + x @ curve[1:], -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression with a light ridge, by Newton's method."""
    design, curve = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(rounds):
        p = logistic(x, curve)
        slope = design.T @ (y - p) - 1e-2 * curve
        bend = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(len(curve))
        curve = curve + np.linalg.solve(bend, slope)
    return curve


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits both models and the curve on labelled documents (doc_id, text; doc_id, toxic).

    All labelled rows that are not held out take part, except that at most MAX_CURVE_ROWS fit
    the curve. A document with several labels counts as toxic if one says so; null ids, texts
    and labels are left out. Without labelled rows every score is 0.5.
    """
    judged = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    judged = stored(judged, "toxicity-labels")
    rows = documents.select("doc_id", "text").where("text is not null").withColumn("fold", fold(F.col("doc_id")))
    train = ~F.col("fold").isin(HELD_OUT, CURVE_FOLD)
    counts = stored(count_grams(rows.where(train).join(small_or_shuffled(judged), "doc_id")), "gram-counts")
    known = stored(kneser_ney(counts), "gram-evidence")
    aside = judged.where(fold(F.col("doc_id")) == CURVE_FOLD)
    share = min(1.0, MAX_CURVE_ROWS / max(1, aside.count()))
    sample = rows.where(F.col("fold") == CURVE_FOLD).join(small_or_shuffled(aside.where(F.rand(seed=7) < share)), "doc_id")
    sample = stored(sample.select("doc_id", "text", "toxic"), "curve-sample")
    judged_rows = with_evidence(sample, known).select("__x", "toxic").collect()
    if not judged_rows:
        return ToxicityModel(known, np.zeros(2 + len(STRETCHES)))
    x, y = np.array([row[0] for row in judged_rows]), np.array([float(row.toxic > 0) for row in judged_rows])
    return ToxicityModel(known, fit_curve(x, y))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_column: str = "text"
) -> DataFrame:
    """Adds score and predicted (1 from the threshold on), replacing columns of these names.

    Null and empty texts get the score of a text without evidence. Equal texts get equal scores.
    """
    curve = model.curve

    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        return pa.array(logistic(x.flatten().to_numpy().reshape(len(x), -1), curve))

    weighed = with_evidence(documents, model.evidence, text_column)
    scored = weighed.withColumn("score", score("__x")).drop("__x")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
