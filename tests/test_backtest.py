"""Quarterly backtests on made-up listings, and training from a saved feature table."""

from __future__ import annotations

import datetime as dt
import math

from tasador import jobs
from tasador.config import CLASS_LABELS
from tasador.plans.backtest import backtest_by_quarter

SCHEMA = (
    "row_id long, scraped_at timestamp, price_aprox_usd string, surface_covered_in_m2 string, surface_total_in_m2 string, "
    "floor string, rooms string, expenses string, barrio string, property_type string"
)


def capture(i: int, day: dt.datetime, price: float) -> tuple:
    return (i, day, str(price), "50", "60", "1", "2", "0", "Palermo", "house")


def test_each_quarter_is_tested_on_earlier_ones_alone(spark):
    rows = [capture(i, dt.datetime(2023, 1 + i % 3, 5), 50_000 + 1000 * i) for i in range(100)]
    rows += [capture(200, dt.datetime(2023, 4, 1), -1)]  # nothing is left of this quarter
    rows += [capture(300 + i, dt.datetime(2023, 9, 30), 50_000 + 1000 * i) for i in range(50)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = backtest_by_quarter(table, n_trees=5).collect()
    assert [(r.quarter, r.train_rows, r.test_rows) for r in found] == [("2023Q3", 99, 49)]
    one = found[0]
    # The quarter's listings cost less than the earlier ones, so only its cheapest third agrees.
    assert one.train_p66 > one.train_p33 > one.test_p66 > one.test_p33
    assert 0.3 < one.agreement < 0.4 and abs(one.accuracy - one.agreement) < 0.15
    later = [*rows, *(capture(500 + i, dt.datetime(2024, 1, 1), 9e6) for i in range(9))]
    assert backtest_by_quarter(spark.createDataFrame(later, SCHEMA), n_trees=5).collect()[0] == one


def test_training_from_the_saved_table_of_the_second_export(spark, small_dir):
    row = jobs.train_listing_feed(spark, small_dir).first()
    total = jobs.prepare_listing_feed(spark, small_dir).count()
    assert (row.total_rows, row.test_rows) == (total, math.ceil(0.2 * total)) and row.train_rows == total - row.test_rows
    report = {r.name: r for r in row.classification_report}
    assert [r.name for r in row.classification_report] == [*CLASS_LABELS, "accuracy", "macro avg", "weighted avg"]
    assert [sum(line) for line in row.confusion_matrix] == [report[c].support for c in CLASS_LABELS]
    assert row.holdout_accuracy == sum(row.confusion_matrix[i][i] for i in range(3)) / row.test_rows
