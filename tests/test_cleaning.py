"""Cleaning, features and labels on a small hand-computed listing file."""

from __future__ import annotations

import pytest

from tasador.operators import quality as Q
from tasador.operators.features import EmptyInputError
from tasador.plans.prepare import clean_listings, prepare_from_clean, prepare_listings
from tasador.sources.listings import MissingColumnsError, canonical_listings, normalize_columns, select_required

HEADER = ("row_id", "price_aprox_usd", "surface_covered_in_m2", "surface_total_in_m2", "floor", "rooms", "expenses",
          "barrio", "property_type")
# Made-up listings: blanks, junk prices, zero and negative values, an outlier, and
# values that sit exactly on the band edges.
ROWS = [
    (1, "100000", "50", "60", "2", "2", "1000", "Palermo", "apartment"),
    (2, None, "50", "60", "2", "2", "1000", "Palermo", "apartment"),
    (3, "0", "50", "60", "2", "2", "1000", "Palermo", "apartment"),
    (4, "consultar", "50", "60", "2", "2", "1000", "Palermo", "apartment"),
    (5, "90000", None, "45", None, None, None, "Recoleta", "apartment"),
    (6, "120000", "40", None, "1", "0", "500", None, "house"),
    (7, "90000", None, None, "3", "3", "0", "Belgrano", "ph"),
    (8, "320000", "80", "70", "-1", "2.5", "-10", "Palermo", "house"),
    (9, "50000", "0", "30", "1", "1", "0", "Almagro", "ph"),
    (10, "9000000", "100", "100", "1", "4", "0", "Retiro", "house"),
    (11, "150000", "30", "-5", "0", "1", "0", "Recoleta", "apartment"),
]


@pytest.fixture()
def raw(spark):
    schema = "row_id bigint, " + ", ".join(f"{c} string" for c in HEADER[1:])
    return spark.createDataFrame(ROWS, schema)


def test_funnel_counts_and_cutoff(raw):
    row = Q.cleaning_funnel(canonical_listings(raw)).first()
    assert (row.rows_in, row.after_price_known, row.after_price_positive, row.after_surface, row.after_outliers) == (
        11, 9, 8, 7, 6)
    assert row.price_cutoff == pytest.approx(8_479_200.0)


def test_rejected_rows_name_the_first_filter_they_fail(raw):
    odd = raw.where("row_id = 1").selectExpr(
        "20L as row_id", "'' as price_aprox_usd", "' 50 ' as surface_covered_in_m2", *raw.columns[3:])
    flat = raw.where("row_id = 1").selectExpr("21L as row_id", "'5' as price_aprox_usd", "'-1' as surface_covered_in_m2", *raw.columns[3:])
    captures = raw.unionByName(odd).unionByName(flat).selectExpr("*", "concat('ZP-', row_id) as listing_id")
    found = {r.row_id: tuple(r)[1:] for r in Q.rejected_listings(captures).collect()}
    assert found == {
        2: ("ZP-2", "price_missing", None, "50", "60"), 3: ("ZP-3", "price_not_positive", "0", "50", "60"),
        4: ("ZP-4", "price_missing", "consultar", "50", "60"), 9: ("ZP-9", "surface_not_positive", "50000", "0", "30"),
        10: ("ZP-10", "price_outlier", "9000000", "100", "100"), 20: ("ZP-20", "price_missing", "", " 50 ", "60"),
        21: ("ZP-21", "surface_not_positive", "5", "-1", "60"),
    }
    kept = {r.row_id for r in clean_listings(captures).rows.collect()}
    assert kept | found.keys() == {r.row_id for r in captures.collect()} and not kept & found.keys()


def test_repaired_rows(raw):
    rows = {r.row_id: r for r in clean_listings(raw).rows.collect()}
    assert sorted(rows) == [1, 5, 6, 7, 8, 11]
    assert (rows[5].surface_covered, rows[5].surface_total, rows[5].floor, rows[5].rooms) == (45, 45, 0, 1)
    assert (rows[6].surface_covered, rows[6].surface_total, rows[6].rooms) == (40, 40, 1)
    assert (rows[7].surface_covered, rows[7].surface_total) == (90, 90)
    assert (rows[8].surface_total, rows[8].floor, rows[8].rooms, rows[8].expenses) == (80, -1, 2.5, -10)
    assert rows[11].surface_total == 30


def test_labels_thresholds_and_vocabulary(raw):
    prep = prepare_listings(raw)
    assert prep.thresholds.p33 == pytest.approx(2000.0)
    assert prep.thresholds.p66 == pytest.approx(3300.0)
    labels = {r.row_id: r.label for r in prep.features.collect()}
    assert labels == {1: "BARATO", 5: "BARATO", 6: "REGULAR", 7: "BARATO", 8: "CARO", 11: "CARO"}
    vocab = {(r.column, r.value): r.code for r in prep.vocabulary.collect()}
    assert [v for (c, v), _ in sorted(vocab.items(), key=lambda kv: (kv[0][0], kv[1])) if c == "neighborhood"] == [
        "Belgrano", "Palermo", "Recoleta", "nan", "Unknown"]
    assert [v for (c, v), _ in sorted(vocab.items(), key=lambda kv: (kv[0][0], kv[1])) if c == "property_type"] == [
        "apartment", "house", "ph", "Unknown"]
    codes = {r.row_id: (r.neighborhood, r.property_type) for r in prep.features.collect()}
    assert codes[6] == (3, 1) and codes[7] == (0, 2)


def test_vocabulary_orders_by_code_point_and_keeps_real_unknown(spark):
    # Made-up category values in mixed case, accents and a literal Unknown.
    names = ["b", "Z", None, "Á", "Unknown", " Bajo  "]
    rows = [(i + 1, "1000", "10", "10", "1", "1", "0", n, "house") for i, n in enumerate(names)]
    raw = spark.createDataFrame(rows, "row_id bigint, " + ", ".join(f"{c} string" for c in HEADER[1:]))
    prep = prepare_from_clean(canonical_listings(raw), 1000.0)
    vocab = sorted((r.code, r.value) for r in prep.vocabulary.where("column = 'neighborhood'").collect())
    assert [v for _, v in vocab] == [" Bajo  ", "Unknown", "Z", "b", "nan", "Á"]


def test_numeric_rule_and_missing_tokens(spark):
    # Made-up cells covering the accepted and rejected number forms.
    cells = ["154000", " 154000.00 ", "1.5400e+05", "-10", "2.5", "", "NA", "consultar", "USD 120000", "PB",
             "inf", "nan", "12d", "0x1p3", "1_000", "+.5"]
    expected = [154000, 154000, 154000, -10, 2.5, None, None, None, None, None, None, None, None, None, None, 0.5]
    rows = [(i, c, "1", "1", "1", "1", "1", "NA", "") for i, c in enumerate(cells)]
    raw = spark.createDataFrame(rows, "row_id bigint, " + ", ".join(f"{c} string" for c in HEADER[1:]))
    got = {r.row_id: r for r in canonical_listings(raw).collect()}
    assert [got[i].price for i in range(len(cells))] == expected
    assert all(got[i].neighborhood is None and got[i].property_type is None for i in range(len(cells)))


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([(1, "1")], "row_id bigint, price string")
    with pytest.raises(MissingColumnsError) as err:
        select_required(normalize_columns(df))
    assert "surface_covered" in str(err.value) and "property_type" in str(err.value)


def test_empty_cleaned_table_is_an_error(spark):
    raw = spark.createDataFrame([(1, "0", "1", "1", "1", "1", "1", "a", "b")],
                                "row_id bigint, " + ", ".join(f"{c} string" for c in HEADER[1:]))
    trimmed = clean_listings(raw)
    with pytest.raises(EmptyInputError):
        prepare_from_clean(trimmed.rows, trimmed.price_cutoff)


def test_repair_counts(raw):
    row = Q.repair_counts(canonical_listings(raw)).first().asDict()
    assert row == {"floor_filled": 1, "rooms_filled": 1, "expenses_filled": 1, "rooms_clipped": 1,
                   "surfaces_estimated": 1, "covered_from_total": 1, "total_raised": 2}


def test_sanitized_ratios_never_fail(spark):
    from tasador.operators.features import add_ratios

    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0, 5.0), (10.0, None, 0.0, None, None), (-5.0, 0.0, -1.0, 2.0, -3.0)],
        "price double, surface_covered double, surface_total double, rooms double, expenses double",
    )
    rows = add_ratios(df).select("price_per_m2", "room_density", "expenses_ratio").collect()
    assert [tuple(r) for r in rows] == [(0.0, 0.0, 0.0), (0.0, 0.0, 0.0), (5.0, 0.0, 0.0)]


def test_each_number_is_parsed_once(raw):
    plan = clean_listings(raw).rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("RLIKE") == 6  # one for each numeric column
