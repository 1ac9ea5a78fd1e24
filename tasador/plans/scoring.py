"""Scoring: validate requests, featurize them with fitted state, predict and report.

Requests are ``(source, position, record, error)`` rows from ``tasador.sources.requests``.
Scoring is one projection pipeline over them: validation, the vocabulary lookup (a
broadcast join of checked size), standardization, the forest and the report are all
per-row expressions, so a whole folder of requests is scored in one pass without a
shuffle. Invalid rows travel through the same pipeline with a placeholder vector and
have their prediction columns nulled at the end, which avoids re-reading the files for
separate error and success branches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.config import (
    CATEGORICAL_COLUMNS,
    MSG_INVALID_VALUE,
    MSG_MISSING_FIELD,
    MSG_OUT_OF_RANGE,
    NO_RECOMMENDATION,
    PLAIN_DECIMAL_REGEX,
    RECOMMENDATIONS,
    REPORT_LABEL_ORDER,
    REPORT_TITLE,
    REQUEST_FIELDS,
    REQUEST_NUMERIC_RANGES,
    UNKNOWN_REQUEST_ID,
)
from tasador.functions.expressions import computed, strip_whitespace
from tasador.operators.features import BandThresholds, ScalerStats, encode_categories
from tasador.plans.training import predict

NUMERIC_REQUEST_FIELDS = tuple(f for f, _, _ in REQUEST_NUMERIC_RANGES)
#: Words that are numbers, inside JSON strings (lower-cased) and outside.
NUMBERS_IN_STRINGS = {f"{sign}nan": float("nan") for sign in ("", "+", "-")} | {
    f"{sign}{word}": float(f"{sign}inf") for sign in ("", "+", "-") for word in ("inf", "infinity")
}
BARE_NUMBERS = {"true": 1.0, "false": 0.0, "NaN": float("nan")}
PROBABILITIES_TYPE = "struct<BARATO:double,CARO:double,REGULAR:double>"


@dataclass(frozen=True)
class ScoringModel:
    """Everything scoring needs: the forest and the state fitted with it (featurizing
    alone needs no forest)."""

    forest: RandomForestClassificationModel | None
    scaler: ScalerStats
    vocabulary: DataFrame
    thresholds: BandThresholds


# ----------------------------------------------------------------------------- values

def json_string_value(text: Column) -> Column:
    """The string inside a JSON string text (unescaped); null for any other JSON text."""
    parsed = F.try_variant_get(F.try_parse_json(text), "$", "string")
    # Without a backslash nothing is escaped, and the string is what stands between the quotes.
    plain = text.substr(F.lit(2), F.length(text) - 2)
    return F.when(text.startswith('"'), F.when(text.contains("\\"), parsed).otherwise(plain))


def request_word(text: Column) -> Column:
    """The text that may spell a number: a JSON string without outer white space, other JSON as it is."""
    return F.when(text.startswith('"'), strip_whitespace(json_string_value(text))).otherwise(text)


def _named_number(names: dict[str, float], word: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), word)


def request_number(text: Column, word: Column) -> Column:
    """A request value as a number, or null when it is not one; ``word`` is its ``request_word``.

    ``true``/``false`` are 1 and 0; JSON numbers and strings that are plain decimals
    (surrounding white space ignored) are numbers; the strings ``nan`` and ``inf`` or
    ``infinity`` (any case and sign) and a bare ``NaN`` are the non-finite numbers they
    name. ``null``, objects, arrays and other text give null.
    """
    return (
        F.when(word.rlike(PLAIN_DECIMAL_REGEX), word.try_cast("double"))
        .when(text.startswith('"'), _named_number(NUMBERS_IN_STRINGS, F.lower(word)))
        .otherwise(_named_number(BARE_NUMBERS, word))
    )


def request_text(text: Column) -> Column:
    """A request value as the text a category lookup uses.

    JSON strings as they are, JSON null as ``None``, a bare ``NaN`` (empty CSV cell) as
    ``nan``, booleans as ``True``/``False``, numbers in their JSON form.
    """
    return (
        F.when(text.startswith('"'), json_string_value(text))
        .when(text == "null", F.lit("None"))
        .when(text == "NaN", F.lit("nan"))
        .when(text == "true", F.lit("True"))
        .when(text == "false", F.lit("False"))
        .otherwise(text)
    )


def category_value(text: Column) -> Column:
    """A request value as the category it names; null where JSON or an empty cell has none."""
    return F.when(~text.isin("null", "NaN"), request_text(text))


def request_id_text(record: Column) -> Column:
    """The id used in messages: its text, ``None`` for null, ``desconocida`` without one."""
    return F.when(~F.map_contains_key(record, "id"), F.lit(UNKNOWN_REQUEST_ID)).otherwise(
        request_text(F.try_element_at(record, F.lit("id")))
    )


def _in_range(value: Column, op: str, bound: float) -> Column:
    finite = F.abs(value) < F.lit(float("inf"))
    compare = value > F.lit(bound) if op == ">" else value >= F.lit(bound)
    return finite & compare


def _truncate(value: Column) -> Column:
    """Truncate toward zero (values here are non-negative)."""
    return value - (value % F.lit(1.0))


# ----------------------------------------------------------------------------- validation

def validate_requests(requests: DataFrame) -> DataFrame:
    """Check required fields, numeric type and range; give the first failure or the values.

    Missing fields are checked first, in field order; then each numeric field in order
    for type, then range. Valid rows get ``rooms`` and ``floor`` truncated toward zero.
    Rows that already carry a read error keep it and are not valid.
    """
    record = F.col("record")
    # Small steps, each computed once per row: the JVM only interprets the code of a large one.
    texts = computed(
        requests,
        {
            "_t": F.struct(*[F.try_element_at(record, F.lit(f)).alias(f) for f in NUMERIC_REQUEST_FIELDS]),
            "_has": F.struct(*[F.map_contains_key(record, f).alias(f) for f in REQUEST_FIELDS]),
        },
    )
    words = computed(
        texts,
        {
            "_w": F.struct(*[request_word(F.col(f"_t.{f}")).alias(f) for f in NUMERIC_REQUEST_FIELDS]),
            "_id": request_id_text(record),
        },
    )
    numbers = [request_number(F.col(f"_t.{f}"), F.col(f"_w.{f}")).alias(f) for f in NUMERIC_REQUEST_FIELDS]
    parsed = computed(words, {"_n": F.struct(*numbers)})
    checks = [(MSG_MISSING_FIELD, f, ~F.col(f"_has.{f}")) for f in REQUEST_FIELDS]
    for f, op, bound in REQUEST_NUMERIC_RANGES:
        value = F.col(f"_n.{f}")
        checks += [(MSG_INVALID_VALUE, f, value.isNull()), (MSG_OUT_OF_RANGE, f, ~_in_range(value, op, bound))]
    first = F.coalesce(*[F.when(fails, F.lit(i + 1)) for i, (_, _, fails) in enumerate(checks)])
    failed = computed(parsed, {"_failed": first})
    around_id = [[part.format(field=f) for part in message.split("{id}")] for message, f, _ in checks]
    head, tail = (F.element_at(F.array(*map(F.lit, parts)), F.col("_failed")) for parts in zip(*around_id))
    error = F.when(F.col("error").isNotNull(), F.col("error")).when(
        record.isNotNull() & F.col("_failed").isNotNull(), F.concat(head, F.col("_id"), tail)
    )
    out = computed(failed, {"error": error})
    out = computed(out, {"valid": F.col("error").isNull() & record.isNotNull()})
    values = {}
    for f in NUMERIC_REQUEST_FIELDS:
        v = F.col(f"_n.{f}")
        if f in ("rooms", "floor"):
            v = _truncate(v)
        values[f] = F.when(F.col("valid"), v)
    return out.withColumns(values).drop("_t", "_w", "_n", "_id", "_has", "_failed")


def validated_columns(key: str = "position") -> list[str]:
    return ["source", key, "valid", "error", *NUMERIC_REQUEST_FIELDS]


# ----------------------------------------------------------------------------- features

def featurize_requests(validated: DataFrame, model: ScoringModel) -> DataFrame:
    """Ratios, category codes and standardized features of each request row.

    None of the training repairs apply: a total surface below the covered one stays.
    Rows that are not valid get zeros so that they can pass through the forest; their
    results are discarded later.
    """
    record = F.col("record")
    filled = {f: F.coalesce(F.col(f), F.lit(0.0)) for f in NUMERIC_REQUEST_FIELDS}
    df = validated.withColumns(
        {
            "price_per_m2": F.when(F.col("valid"), F.try_divide(F.col("price"), F.col("surface_covered"))),
            "room_density": F.when(F.col("valid"), F.try_divide(F.col("rooms"), F.col("surface_total"))),
            "expenses_ratio": F.when(F.col("valid"), F.try_divide(F.col("expenses"), F.col("price"))),
        }
    )
    texts = {c: request_text(F.try_element_at(record, F.lit(c))) for c in CATEGORICAL_COLUMNS}
    df = computed(df, {f"_{c}_text": texts[c] for c in CATEGORICAL_COLUMNS})
    encoded = encode_categories(
        df, model.vocabulary, text_columns={c: F.col(f"_{c}_text") for c in CATEGORICAL_COLUMNS}
    )
    # Placeholders for rows that are not valid.
    placeholders = {f: filled[f] for f in NUMERIC_REQUEST_FIELDS}
    placeholders.update({r: F.coalesce(F.col(r), F.lit(0.0)) for r in ("price_per_m2", "room_density",
                                                                         "expenses_ratio")})
    placeholders.update({c: F.coalesce(F.col(c), F.lit(0)) for c in CATEGORICAL_COLUMNS})
    return encoded.withColumn("price_per_m2_raw", F.col("price_per_m2")).withColumns(placeholders)


def predict_requests(featurized: DataFrame, model: ScoringModel) -> DataFrame:
    """Class probabilities, prediction and confidence from the forest."""
    return predict(model.forest, featurized, model.scaler)


# ----------------------------------------------------------------------------- report

def _percent(p: Column) -> Column:
    return F.format_number(F.coalesce(p, F.lit(0.0)) * F.lit(100.0), 1)


def listing_report(prediction: Column, confidence: Column, price_per_m2: Column, probabilities: Column) -> Column:
    """The twelve-line Spanish analysis report of one scored request."""
    recommendation = F.lit(NO_RECOMMENDATION)
    for label, text in RECOMMENDATIONS.items():
        recommendation = F.when(prediction == label, F.lit(text)).otherwise(recommendation)
    lines = [
        F.lit(REPORT_TITLE),
        F.lit(""),
        F.concat(F.lit("📊 Clasificación: "), prediction),
        F.concat(F.lit("🎯 Confianza del modelo: "), _percent(confidence), F.lit("%")),
        F.concat(F.lit("💰 Precio por m²: $"), F.format_number(price_per_m2, 2), F.lit(" USD")),
        F.lit(""),
        F.concat(F.lit("💬 Recomendación: "), recommendation),
        F.lit(""),
        F.lit("📈 Probabilidades:"),
    ]
    for label in REPORT_LABEL_ORDER:
        lines.append(F.concat(F.lit(f"   - {label}: "), _percent(probabilities.getField(label)), F.lit("%")))
    return F.concat_ws("\n", *lines)


# ----------------------------------------------------------------------------- results

def score_requests(requests: DataFrame, model: ScoringModel, key: str = "position") -> DataFrame:
    """Exactly one result per request row: a prediction and report, or an error.

    ``requests`` has ``source``, the key column, ``record`` and ``error``. Error rows keep
    their message and get null prediction columns; success rows get a null error.
    """
    validated = validate_requests(requests)
    scored = predict_requests(featurize_requests(validated, model), model)
    ok = F.col("valid")
    ppm = F.col("price_per_m2_raw")
    return scored.select(
        "source",
        F.col(key).cast("long").alias(key),
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        F.when(ok, F.col("prediction")).alias("prediction"),
        F.when(ok, F.col("confidence")).alias("confidence"),
        F.when(ok, ppm).alias("price_per_m2"),
        F.when(ok, F.col("probabilities")).cast(PROBABILITIES_TYPE).alias("probabilities"),
        F.when(ok, listing_report(F.col("prediction"), F.col("confidence"), ppm, F.col("probabilities")))
        .alias("report"),
        F.when(~ok, F.col("error")).alias("error"),
    )


def _json_text(value: Column) -> Column:
    """Compact JSON text of a string value; ``null`` for null."""
    return F.regexp_replace(F.to_json(F.array(value)), r"^\[|\]$", "")


def listing_requests(listings: DataFrame) -> DataFrame:
    """Raw listing captures as request records keyed by row id.

    Each cell becomes a JSON string value (null as ``null``) under its canonical name;
    ``id`` is the row id.
    """
    from tasador.sources.listings import normalize_columns

    named = normalize_columns(listings)
    entries = [F.lit("id"), F.col("row_id").cast("string")]
    for f in REQUEST_FIELDS:
        entries += [F.lit(f), _json_text(F.col(f).cast("string"))]
    return named.select(
        F.lit("listing_rows").alias("source"),
        F.col("row_id"),
        F.create_map(*entries).alias("record"),
        F.lit(None).cast("string").alias("error"),
    )

