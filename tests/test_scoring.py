"""Request validation messages, value rules and the analysis report text."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from tasador.config import RECOMMENDATIONS
from tasador.plans.scoring import listing_report, validate_requests

# Made-up request fields of one sample listing.
BASE = {"id": 1, "price": 98500, "surface_covered": 41, "surface_total": 47, "rooms": 2, "floor": 8,
        "expenses": 31500, "neighborhood": "Almagro", "property_type": "PH"}


def record_of(payload: dict) -> dict:
    return {k: json.dumps(v, ensure_ascii=False, separators=(",", ":")) for k, v in payload.items()}


def validate(spark, payloads):
    rows = [("t", i + 1, record_of(p), None) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "source string, position bigint, record map<string,string>, error string")
    return {r.position: r for r in validate_requests(df).collect()}


def changed(**kw):
    p = dict(BASE)
    for k, v in kw.items():
        if v is KeyError:
            p.pop(k)
        else:
            p[k] = v
    return p


CASES = [
    (changed(price=KeyError), "❌ Error: Falta campo requerido 'price' en propiedad 1"),
    (changed(price=KeyError, id=KeyError), "❌ Error: Falta campo requerido 'price' en propiedad desconocida"),
    (changed(price=None), "❌ Error: Valor inválido para 'price' en propiedad 1"),
    (changed(price="abc"), "❌ Error: Valor inválido para 'price' en propiedad 1"),
    (changed(price=0), "❌ Error: Valor fuera de rango para 'price' en propiedad 1"),
    (changed(price="nan"), "❌ Error: Valor fuera de rango para 'price' en propiedad 1"),
    (changed(price=-1, rooms="x"), "❌ Error: Valor fuera de rango para 'price' en propiedad 1"),
    (changed(rooms=0.5), "❌ Error: Valor fuera de rango para 'rooms' en propiedad 1"),
    (changed(expenses=-1, id="R-7"), "❌ Error: Valor fuera de rango para 'expenses' en propiedad R-7"),
    (changed(floor="1e999"), "❌ Error: Valor fuera de rango para 'floor' en propiedad 1"),
    (changed(id=None, surface_total={"a": 1}), "❌ Error: Valor inválido para 'surface_total' en propiedad None"),
    (changed(neighborhood=KeyError, rooms="x"), "❌ Error: Falta campo requerido 'neighborhood' en propiedad 1"),
]


@pytest.mark.parametrize("payload,message", CASES)
def test_validation_messages(spark, payload, message):
    row = validate(spark, [payload])[1]
    assert not row.valid and row.error == message
    assert row.price is None


def test_valid_requests_are_truncated_and_not_repaired(spark):
    rows = validate(spark, [
        changed(rooms=1.9, floor=0.5),
        changed(price="150000", rooms=True),
        changed(surface_total=10),
        changed(neighborhood="almagro"),
        changed(neighborhood=None, notes="extra key"),
    ])
    assert all(r.valid and r.error is None for r in rows.values())
    assert (rows[1].rooms, rows[1].floor) == (1.0, 0.0)
    assert (rows[2].price, rows[2].rooms) == (150000.0, 1.0)
    assert rows[3].surface_total == 10.0


def test_read_errors_pass_through(spark):
    df = spark.createDataFrame([("f.txt", 0, None, "❌ boom")],
                               "source string, position bigint, record map<string,string>, error string")
    row = validate_requests(df).first()
    assert not row.valid and row.error == "❌ boom"


REPORTS = [
    (
        ("BARATO", 0.6, 1875.0, 0.6, 0.25, 0.15),
        "🏠 ANÁLISIS DE PROPIEDAD\n\n📊 Clasificación: BARATO\n🎯 Confianza del modelo: 60.0%\n"
        "💰 Precio por m²: $1,875.00 USD\n\n💬 Recomendación: %BARATO%\n\n📈 Probabilidades:\n"
        "   - BARATO: 60.0%\n   - REGULAR: 25.0%\n   - CARO: 15.0%",
    ),
    (
        ("CARO", 0.4567, 1234567.891, 0.1, 0.4433, 0.4567),
        "🏠 ANÁLISIS DE PROPIEDAD\n\n📊 Clasificación: CARO\n🎯 Confianza del modelo: 45.7%\n"
        "💰 Precio por m²: $1,234,567.89 USD\n\n💬 Recomendación: %CARO%\n\n📈 Probabilidades:\n"
        "   - BARATO: 10.0%\n   - REGULAR: 44.3%\n   - CARO: 45.7%",
    ),
    (
        ("OTRO", 0.5, 0.25, 0.5, 0.25, 0.25),
        "🏠 ANÁLISIS DE PROPIEDAD\n\n📊 Clasificación: OTRO\n🎯 Confianza del modelo: 50.0%\n"
        "💰 Precio por m²: $0.25 USD\n\n💬 Recomendación: Sin recomendación disponible.\n\n📈 Probabilidades:\n"
        "   - BARATO: 50.0%\n   - REGULAR: 25.0%\n   - CARO: 25.0%",
    ),
]


@pytest.mark.parametrize("values,text", REPORTS)
def test_report_text(spark, values, text):
    df = spark.createDataFrame([values], "p string, c double, m double, b double, r double, k double")
    probs = F.struct(F.col("b").alias("BARATO"), F.col("k").alias("CARO"), F.col("r").alias("REGULAR"))
    report = df.select(listing_report(F.col("p"), F.col("c"), F.col("m"), probs).alias("report")).first().report
    for band, advice in RECOMMENDATIONS.items():
        text = text.replace(f"%{band}%", advice)
    assert report == text


def test_generated_code_of_validation_is_small_enough_to_be_compiled(spark, capsys):
    rows = spark.createDataFrame([("t", 1, record_of(BASE), None)], "source string, position bigint, record map<string,string>, error string")
    validate_requests(rows).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8_000  # the JVM interprets longer methods
