"""Manifests against trees built level by level in plain Python, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tasador.llm import merkle_manifest as M


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the joined siblings before and after it on every level."""
    proofs, level, holds = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        parents, held = [], []
        for first in range(0, len(level), fanout):
            run = level[first : first + fanout]
            for own in range(len(run)):
                for leaf in holds[first + own]:
                    proofs[leaf].append(("".join(run[:own]), "".join(run[own + 1 :])))
            parents.append(sha("".join(run)))
            held.append([leaf for part in holds[first : first + fanout] for leaf in part])
        level, holds = parents, held
    return level[0], proofs


def plain_manifest(rows: list[tuple], fanout: int) -> list[tuple]:
    """Rows (group, place, leaf, subroot, root, proof), sorted."""
    groups = {}
    for group, place, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((place, leaf))
    trees = [plain_tree([leaf for _, leaf in leaves], fanout) for leaves in groups.values()]
    root, tops = plain_tree([subroot for subroot, _ in trees], fanout)
    return [
        (group, place, leaf, subroot, root, proof + top)
        for (group, leaves), (subroot, proofs), top in zip(groups.items(), trees, tops)
        for (place, leaf), proof in zip(leaves, proofs)
    ]


def found(manifest) -> list[tuple]:
    rows = manifest.select("lang", "id", "leaf", "subroot", "root", "proof").collect()
    return [(r.lang, r.id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in rows]


@pytest.mark.parametrize("fanout, most", [(2, 4), (3, 9), (2, 4096)])
def test_equals_a_plain_tree(spark, monkeypatch, fanout, most):
    monkeypatch.setattr(M, "BLOCK_LEAVES", most)
    sizes = {None: 1, "de": 37, "en": 130, "es": 2, "ñ": 17, "z": 33}
    rows = [(lang, i * 3 % 1009, sha(f"{lang}{i}")) for lang, size in sizes.items() for i in range(size)]
    rows += [("de", None, sha("no id")), ("de", 3, sha("same id")), ("en", 3, sha("en1"))]
    table = spark.createDataFrame(rows, "lang string, id long, leaf string").withColumn("root", F.lit("replaced"))
    manifest = M.merkle_manifest(table.repartition(5), "leaf", "lang", "id", fanout)
    assert sorted(found(manifest), key=repr) == sorted(plain_manifest(rows, fanout), key=repr)


def test_only_changed_rows_fail(spark):
    table = spark.range(50).select(F.lit("a").alias("lang"), "id", M.row_digest(F.col("id")).alias("leaf"))
    manifest = M.merkle_manifest(table, "leaf", "lang", "id")
    leaf = F.when(F.col("id") == 7, M.row_digest(F.lit(8))).otherwise(F.col("leaf"))
    wrong = manifest.where(M.folded_root(leaf, F.col("proof")) != F.col("root"))
    assert [r.id for r in wrong.collect()] == [7]


def test_single_row_and_empty_table(spark):
    table = spark.createDataFrame([("a", 1, "leaf")], "lang string, id long, leaf string")
    assert found(M.merkle_manifest(table, "leaf", "lang", "id")) == [("a", 1, "leaf", "leaf", "leaf", [])]
    assert M.merkle_manifest(table.limit(0), "leaf", "lang", "id").collect() == []


def test_row_digest_keeps_values_apart(spark):
    steps = "array<struct<before:string,after:string>>"
    table = spark.createDataFrame([("ñ", None, 12, [])], f"a string, b string, c long, proof {steps}")
    digest = M.row_digest(F.col("a"), F.col("b"), F.col("c"))
    digests = table.select(digest.alias("all"), M.siblings_digest(F.col("proof")).alias("none")).first()
    assert (digests["all"], digests["none"]) == (sha("2:ñ-2:12"), sha(""))
