"""Category codes follow the order of the distinct texts, in one range of values and in many."""

from __future__ import annotations

import pytest

from tasador.operators.features import fit_vocabulary


@pytest.mark.parametrize("coalesce", ["true", "false"])
@pytest.mark.parametrize("extra", [[], ["Unknown"]])
def test_codes_follow_code_points(spark, coalesce, extra):
    names = [f"Barrio {i}" for i in range(120)] + ["Ñuñez", "ñandú", "", " a", "𝒜", "￮", *extra]
    rows = [(name, "PH") for name in names * 2] + [(None, "house")]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)
    try:
        found = fit_vocabulary(spark.createDataFrame(rows, "neighborhood string, property_type string")).collect()
    finally:
        spark.conf.set(setting, before)
    codes = {(r.column, r.value): r.code for r in found}
    expected = sorted({*names, "nan"}) + ([] if extra else ["Unknown"])
    assert codes == {("neighborhood", v): i for i, v in enumerate(expected)} | {
        ("property_type", v): i for i, v in enumerate(["PH", "house", "Unknown"])
    }
