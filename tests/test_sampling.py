"""Stratified split and folds: exact quotas, balance and independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tasador.operators.sampling import with_row_id, stratified_folds, stratified_split, split_quotas


def labelled(spark, counts):
    rows, rid = [], 0
    for label, n in counts.items():
        for _ in range(n):
            rid += 1
            rows.append((rid, label))
    return spark.createDataFrame(rows, "row_id bigint, label string")


def test_quotas_follow_largest_remainder():
    assert split_quotas({"BARATO": 9895, "CARO": 9366, "REGULAR": 10327}) == {
        "BARATO": 1979, "CARO": 1873, "REGULAR": 2066}
    quotas = split_quotas({"BARATO": 1, "CARO": 1, "REGULAR": 1})
    assert sum(quotas.values()) == 1 and quotas["BARATO"] == 1


def test_split_is_exact_and_stable_under_repartitioning(spark):
    counts = {"BARATO": 333, "CARO": 290, "REGULAR": 401}
    df = labelled(spark, counts)
    a = {r.row_id: r.is_test for r in stratified_split(df).collect()}
    b = {r.row_id: r.is_test for r in stratified_split(df.repartition(7)).collect()}
    assert a == b
    assert sum(a.values()) == math.ceil(0.2 * sum(counts.values()))
    per_class = stratified_split(df).groupBy("label").agg(F.count_if("is_test").alias("t")).collect()
    quotas = split_quotas(counts)
    assert {r.label: r.t for r in per_class} == quotas


def test_folds_are_balanced_and_independent_of_the_split(spark):
    counts = {"BARATO": 101, "CARO": 57, "REGULAR": 212}
    df = labelled(spark, counts)
    folds = stratified_folds(df)
    sizes = [r["n"] for r in folds.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    for label in counts:
        per = [r["n"] for r in folds.where(F.col("label") == label).groupBy("fold").agg(
            F.count(F.lit(1)).alias("n")).collect()]
        assert max(per) - min(per) <= 1
    joined = folds.join(stratified_split(df), ["row_id", "label"])
    test_folds = {r.fold for r in joined.where("is_test").select("fold").distinct().collect()}
    assert len(test_folds) > 1


def test_bucketed_ranks_equal_one_global_sort(spark, monkeypatch):
    import hashlib

    from tasador.operators import sampling

    # Force several hash-prefix digits so ranking runs in many buckets per class.
    monkeypatch.setattr(sampling, "ROWS_PER_BUCKET", 2)
    counts = {"BARATO": 150, "CARO": 90, "REGULAR": 200}
    df = labelled(spark, counts)
    ranked = {r.row_id: r.class_rank for r in sampling.rank_within_class(df, "split").collect()}
    assert sampling._bucket_digits(440) >= 2
    for label in counts:
        ids = [r.row_id for r in df.where(F.col("label") == label).collect()]
        order = sorted(ids, key=lambda i: (hashlib.md5(f"42:split:{i}".encode()).hexdigest(), i))
        assert [ranked[i] for i in order] == list(range(1, len(ids) + 1))


def test_rows_without_a_key_get_repeatable_ids(spark):
    table = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", None), (None, 1.0), ("a", 1.0)], "x string, y double")
    found = {tuple(r) for r in with_row_id(table).collect()}
    assert len({r[0] for r in found}) == 5 and sorted(map(repr, (r[1:] for r in found))) == sorted(repr(tuple(r)) for r in table.collect())
    assert {tuple(r) for r in with_row_id(table.repartition(4)).collect()} == found


def test_folds_read_their_rows_once_if_these_are_counted_elsewhere(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    counts = {"BARATO": 7, "CARO": 5, "REGULAR": 8}
    df = labelled(spark, counts)
    folds = stratified_folds(df.mapInArrow(counted, df.schema), counts=counts, counted_in=df).collect()
    assert read.value == 20
    assert sorted(folds) == sorted(stratified_folds(df).collect())
