"""Evaluate and calibrate a binary classifier from each row's ``margin`` and ground-truth ``label`` (0 or 1)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docintake.session import materialize_with_metrics

_MAX_NEWTON_STEPS = 200


def _count_labels_by_margin(labelled_df: DataFrame, *keys: str) -> DataFrame:
    counts = F.count_if(F.col("label") == 1).alias("pos"), F.count_if(
        F.col("label") == 0
    ).alias("neg")
    return labelled_df.groupBy(*keys, "margin").agg(*counts)


def evaluate_margins(labelled_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the confusion matrix at margin 0, the accuracy and the exact ROC AUC per ``group_col``.

    AUC needs the cumulative count of negatives below each margin. Margins are range-partitioned so
    that a large group spans many tasks: each partition is aggregated independently, and only one
    summary row per partition and group is shuffled for the final aggregation.
    """
    pos = F.col("pos")
    neg = F.col("neg")
    predicted_pos = F.col("margin") > 0
    range_window = (
        Window.partitionBy("range", group_col)
        .orderBy("margin")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = (
        Window.partitionBy(group_col)
        .orderBy("lowest")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_totals = (
        _count_labels_by_margin(labelled_df, group_col)
        .repartitionByRange(group_col, "margin")
        .withColumn("range", F.spark_partition_id())
        .withColumn("wins", pos * (F.sum(neg).over(range_window) - neg / 2))
        .groupBy("range", group_col)
        .agg(
            F.min("margin").alias("lowest"),
            *(F.sum(name).alias(name) for name in ("pos", "neg", "wins")),
            F.sum(F.when(predicted_pos, pos).otherwise(0)).alias("true_pos"),
            F.sum(F.when(predicted_pos, neg).otherwise(0)).alias("false_pos"),
        )
    )
    group_totals = (
        range_totals.withColumn(
            "wins",
            F.col("wins") + pos.cast("double") * (F.sum(neg).over(group_window) - neg),
        )
        .groupBy(group_col)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("pos", "neg", "wins", "true_pos", "false_pos")
            )
        )
    )
    true_neg = neg - F.col("false_pos")
    return group_totals.select(
        group_col,
        "true_pos",
        "false_pos",
        true_neg.alias("true_neg"),
        (pos - F.col("true_pos")).alias("false_neg"),
        ((F.col("true_pos") + true_neg) / (pos + neg)).alias("accuracy"),
        F.try_divide("wins", pos.cast("double") * neg).alias("auc"),
    )


class Calibration(NamedTuple):
    """Fitted Platt scaling parameters, with the mean log loss before and after calibration."""

    n_posts: int
    slope: float
    intercept: float
    loss_before: float | None
    loss_after: float | None

    def probability(self, margin: Column) -> Column:
        """Return the calibrated probability of label 1."""
        return _sigmoid(margin * self.slope + self.intercept)


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


class _LossState(NamedTuple):
    """The L2-regularised loss at one (slope, intercept), with its gradient and Hessian."""

    point: np.ndarray
    loss: float
    objective: float
    gradient: np.ndarray
    hessian: np.ndarray


def _evaluate_loss(counts: DataFrame, params: np.ndarray) -> _LossState:
    margin, pos, neg, logit, prob = map(
        F.col, ("margin", "pos", "neg", "logit", "chance")
    )
    n_rows = pos + neg
    loss = (
        n_rows * (F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit))))
        - pos * logit
    )
    logit_grad = n_rows * prob - pos
    logit_hess = n_rows * prob * (1 - prob)
    terms = (
        loss,
        logit_grad * margin,
        logit_grad,
        logit_hess * margin * margin,
        logit_hess * margin,
        logit_hess,
    )
    calibrated_margin = margin * float(params[0]) + float(params[1])
    predictions = counts.withColumn("logit", calibrated_margin).withColumn(
        "chance", _sigmoid(logit)
    )
    total_loss, *sums = predictions.agg(*map(F.sum, terms)).collect()[0]
    hessian = np.array([sums[2:4], sums[3:5]]) + np.eye(2)
    return _LossState(
        params,
        total_loss,
        total_loss + params @ params / 2,
        np.array(sums[:2]) + params,
        hessian,
    )


def calibrate_margins(labelled_df: DataFrame) -> Calibration:
    """Fit Platt scaling: find the slope and intercept that minimise log loss plus half their squared L2 norm.

    Rows are first aggregated to label counts per distinct margin. Each step of Newton's method is
    then a single aggregation over those counts that returns six numbers.
    """
    counts, metrics = materialize_with_metrics(
        _count_labels_by_margin(labelled_df), rows=F.sum(F.col("pos") + F.col("neg"))
    )
    if not metrics["rows"]:
        return Calibration(0, 0.0, 0.0, None, None)

    uncalibrated = _evaluate_loss(counts, np.array([1.0, 0.0]))
    best = _evaluate_loss(counts, np.zeros(2))
    step_size = 1.0
    for _ in range(_MAX_NEWTON_STEPS):
        newton_step = np.linalg.solve(best.hessian, -best.gradient)
        if (np.abs(newton_step) <= 1e-10 * (1 + np.abs(best.point))).all():
            n_rows = metrics["rows"]
            return Calibration(
                n_rows,
                *best.point.tolist(),
                uncalibrated.loss / n_rows,
                best.loss / n_rows,
            )
        trial = _evaluate_loss(counts, best.point + step_size * newton_step)
        best, step_size = (
            (trial, 1.0)
            if trial.objective <= best.objective * (1 + 1e-12)
            else (best, step_size / 2)
        )
    raise ArithmeticError(
        "Calibration did not converge; check the margins for infinite values."
    )
