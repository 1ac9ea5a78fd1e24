"""Classifier evaluation over a table of ``(label, prediction)`` rows.

Everything is an aggregation to at most nine confusion cells; the per-class metrics are
then computed from that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.config import CLASS_LABELS, TARGET_CONFIDENCE


def _class_grid(spark: SparkSession) -> DataFrame:
    """Every (actual, predicted) pair of classes, in class order."""
    rows = [(a, p, i, j) for i, a in enumerate(CLASS_LABELS) for j, p in enumerate(CLASS_LABELS)]
    return spark.createDataFrame(rows, "actual string, predicted string, actual_i int, predicted_i int")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Rows, correct predictions and their share."""
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct"), F.col("rows")).cast("double"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Counts by actual and predicted class, all nine cells present."""
    spark = predictions.sparkSession
    cells = predictions.groupBy(F.col("label").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = _class_grid(spark)
    return (
        grid.join(cells, on=["actual", "predicted"], how="left")
        .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "actual_i",
                "predicted_i")
        .orderBy("actual_i", "predicted_i")
        .drop("actual_i", "predicted_i")
    )


def confusion_lists(matrix: DataFrame) -> list[list[int]]:
    """The counts of a confusion matrix by true class, then by predicted class, in class order."""
    cells = {(r["actual"], r["predicted"]): r["count"] for r in matrix.collect()}
    return [[cells[actual, predicted] for predicted in CLASS_LABELS] for actual in CLASS_LABELS]


def per_class_metrics(matrix: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class from a confusion matrix (0/0 is 0)."""
    support = matrix.groupBy(F.col("actual").alias("name")).agg(F.sum("count").alias("support"))
    predicted = matrix.groupBy(F.col("predicted").alias("name")).agg(F.sum("count").alias("n_predicted"))
    correct = matrix.where(F.col("actual") == F.col("predicted")).select(
        F.col("actual").alias("name"), F.col("count").alias("correct")
    )
    joined = support.join(predicted, "name").join(correct, "name")
    precision = F.coalesce(F.try_divide(F.col("correct"), F.col("n_predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("correct"), F.col("support")), F.lit(0.0))
    out = joined.select("name", precision.alias("precision"), recall.alias("recall"),
                        F.col("support").cast("long").alias("support"), "correct")
    f1 = F.coalesce(
        F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        F.lit(0.0),
    )
    return out.withColumn("f1", f1)


def classification_report(matrix: DataFrame, digits: int = 4) -> DataFrame:
    """Per-class rows, then accuracy, macro avg and weighted avg, rounded to ``digits``."""
    per_class = per_class_metrics(matrix)
    totals = per_class.agg(
        F.sum("support").alias("total"),
        F.sum("correct").alias("correct"),
        F.avg("precision").alias("macro_p"),
        F.avg("recall").alias("macro_r"),
        F.avg("f1").alias("macro_f1"),
        F.sum(F.col("precision") * F.col("support")).alias("w_p"),
        F.sum(F.col("recall") * F.col("support")).alias("w_r"),
        F.sum(F.col("f1") * F.col("support")).alias("w_f1"),
    )
    acc = F.coalesce(F.try_divide(F.col("correct"), F.col("total")), F.lit(0.0))

    def weighted(c: str):
        return F.coalesce(F.try_divide(F.col(c), F.col("total")), F.lit(0.0))

    summary = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("name"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), F.col("total").alias("support"), F.lit(3).alias("_o")),
                F.struct(F.lit("macro avg").alias("name"), F.col("macro_p").alias("precision"),
                         F.col("macro_r").alias("recall"), F.col("macro_f1").alias("f1"),
                         F.col("total").alias("support"), F.lit(4).alias("_o")),
                F.struct(F.lit("weighted avg").alias("name"), weighted("w_p").alias("precision"),
                         weighted("w_r").alias("recall"), weighted("w_f1").alias("f1"),
                         F.col("total").alias("support"), F.lit(5).alias("_o")),
            )
        ).alias("e")
    ).select("e.*")
    order = F.lit(9)
    for i, c in enumerate(CLASS_LABELS):
        order = F.when(F.col("name") == c, F.lit(i)).otherwise(order)
    classes = per_class.select("name", "precision", "recall", "f1", "support", order.alias("_o"))
    both = classes.unionByName(summary)
    return both.orderBy("_o").select(
        "name",
        *[F.round(c, digits).alias(c) for c in ("precision", "recall", "f1")],
        F.col("support").cast("long").alias("support"),
    )


def holdout_evaluation(predictions: DataFrame) -> DataFrame:
    """Per actual class: support, counts by predicted class, precision, recall, F1 and the
    overall accuracy."""
    matrix = confusion_matrix(predictions)
    counts = matrix.groupBy(F.col("actual").alias("label")).agg(
        F.sum("count").alias("support"),
        *[F.sum(F.when(F.col("predicted") == c, F.col("count")).otherwise(0)).alias(f"pred_{c.lower()}")
          for c in CLASS_LABELS],
    )
    metrics = per_class_metrics(matrix).select(F.col("name").alias("label"), "precision", "recall", "f1", "correct")
    everything = Window.partitionBy()
    acc = F.coalesce(
        F.try_divide(F.sum("correct").over(everything), F.sum("support").over(everything)), F.lit(0.0)
    ).cast("double")
    return (
        counts.join(metrics, on="label").withColumn("accuracy", acc)
        .select("label", F.col("support").cast("long").alias("support"),
                *[F.col(f"pred_{c.lower()}").cast("long").alias(f"pred_{c.lower()}") for c in CLASS_LABELS],
                "precision", "recall", "f1", "accuracy")
    )


def confidence_when_correct(predictions: DataFrame, goal: float = TARGET_CONFIDENCE) -> DataFrame:
    """Correct predictions, their mean confidence and the share above the goal."""
    correct = F.col("prediction") == F.col("label")
    return predictions.agg(
        F.count_if(correct).alias("correct"),
        F.avg(F.when(correct, F.col("confidence"))).alias("mean_confidence"),
        F.try_divide(F.count_if(correct & (F.col("confidence") > goal)), F.count_if(correct)).cast("double")
        .alias("share_above"),
    )
