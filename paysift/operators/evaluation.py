"""Evaluate scores and flags against ground-truth labels. No upstream stage depends on the label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

from paysift.functions.numbers import ratio_or_zero, sum_where
from paysift.operators.distribution import cumulative_counts_desc
from paysift.operators.frames import aggregate_rows
from paysift.operators.risk import (
    AUTO,
    AUTO_THRESHOLD,
    CONTAMINATION,
    Contamination,
    inlier_fraction,
)
from paysift.schema import LABEL, NORMAL_LABEL, OUTLIER_FLAG, RAW_SCORE

CONFUSION_MATRIX_CELLS = (
    "true_positive",
    "false_positive",
    "false_negative",
    "true_negative",
)

# Maps each setting name to the predicate that marks a row as an alert.
Settings = Mapping[str, Column]


def is_anomaly() -> Column:
    """Return a predicate that is true for any label other than NORMAL, including null."""
    return ~col(LABEL).eqNullSafe(NORMAL_LABEL)


def is_flagged() -> Column:
    return col(OUTLIER_FLAG) == 1


def default_threshold_settings(contamination: float = CONTAMINATION) -> Settings:
    """Return settings for the contamination used to flag the rows and the automatic threshold."""
    return {str(contamination): is_flagged(), AUTO: col(RAW_SCORE) > AUTO_THRESHOLD}


def _confusion_counts(
    is_alert: Column, anomaly_count: Column, normal_count: Column
) -> list[Column]:
    """Build the four confusion matrix aggregates from each row's per-class counts."""
    counts = [
        sum_where(is_alert, anomaly_count),
        sum_where(is_alert, normal_count),
        sum_where(~is_alert, anomaly_count),
        sum_where(~is_alert, normal_count),
    ]
    return [count.alias(name) for name, count in zip(CONFUSION_MATRIX_CELLS, counts)]


def _row_confusion_counts(is_alert: Column) -> list[Column]:
    anomaly = is_anomaly().cast("int")
    return _confusion_counts(is_alert, anomaly, 1 - anomaly)


def _with_metrics(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(col, CONFUSION_MATRIX_CELLS)
    return counts.withColumns(
        {
            "n_rows": tp + fp + fn + tn,
            "actual_anomalies": tp + fn,
            "alerts": tp + fp,
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
        }
    )


def binarize_labels(flagged: DataFrame) -> DataFrame:
    """Add the actual and predicted labels as 0/1 columns."""
    return flagged.withColumns(
        {
            "actual_anomaly": is_anomaly().cast("int"),
            "predicted_anomaly": is_flagged().cast("int"),
        }
    )


def compute_confusion_metrics(
    flagged: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, precision and recall. A zero denominator yields 0."""
    counts = flagged.groupBy(*groups).agg(*_row_confusion_counts(is_flagged()))
    return _with_metrics(counts).select(
        *groups, *CONFUSION_MATRIX_CELLS, "precision", "recall"
    )


def compute_confusion_by_segment(
    flagged: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Apply ``compute_confusion_metrics`` per value of each string column in ``dimensions``."""
    segments = flagged.unpivot(
        [LABEL, OUTLIER_FLAG], list(dimensions), "dimension", "segment"
    )
    return compute_confusion_metrics(segments, ["dimension", "segment"])


def compare_settings(flagged: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Compute the alert count and confusion metrics for each setting in a single pass."""
    setting_aggs = [
        [lit(name).alias("setting"), *_row_confusion_counts(is_alert)]
        for name, is_alert in (settings or default_threshold_settings()).items()
    ]
    counts = aggregate_rows(flagged, setting_aggs)
    return _with_metrics(counts).select(
        "setting", "alerts", *CONFUSION_MATRIX_CELLS, "precision", "recall"
    )


def alerts_by_label(flagged: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Compute the alert rate per label and setting."""
    setting_aggs = [
        [
            lit(name).alias("setting"),
            F.count("*").alias("transactions"),
            count_if(is_alert).alias("alerts"),
        ]
        for name, is_alert in (settings or default_threshold_settings()).items()
    ]
    counts = aggregate_rows(flagged, setting_aggs, groups=[LABEL])
    return counts.withColumn("alert_share", col("alerts") / col("transactions"))


def _cumulative_counts_by_score(
    scored: DataFrame,
    groups: Sequence[str] = (),
    extra_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count anomalous and normal rows at each distinct score, and cumulatively at or above it."""
    conditions = {
        "anomalies": is_anomaly(),
        "normals": ~is_anomaly(),
        **(extra_counts or {}),
    }
    return cumulative_counts_desc(scored, RAW_SCORE, conditions, groups)


def _roc_auc() -> Column:
    """Compute ROC AUC: the fraction of (anomaly, normal) pairs where the anomaly scores higher.

    Ties count as one half. Pairs are summed as decimals because their count can overflow a bigint,
    and a double would make the result depend on summation order.
    """
    doubled_weight = 2 * (col("all_normals") - col("normals")) + col("normals_here")
    doubled_u = F.sum(col("anomalies_here").cast("decimal(19)") * doubled_weight).cast(
        "double"
    )
    n_pairs = F.sum("anomalies_here").cast("double") * F.sum("normals_here")
    return try_divide(doubled_u, 2 * n_pairs).alias("roc_auc")


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute alert count, precision, recall and false-positive rate at each score threshold."""
    alerts = col("anomalies") + col("normals")
    return _cumulative_counts_by_score(scored).select(
        col("step").alias("point_no"),
        col(RAW_SCORE).alias("threshold"),
        alerts.alias("alerts"),
        col("anomalies").alias("true_positive"),
        col("normals").alias("false_positive"),
        ratio_or_zero("anomalies", alerts).alias("precision"),
        ratio_or_zero("anomalies", "all_anomalies").alias("recall"),
        ratio_or_zero("normals", "all_normals").alias("false_positive_rate"),
    )


def ranking_metrics(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC and average precision. Undefined metrics are null."""
    precision = col("anomalies") / (col("anomalies") + col("normals"))
    anomaly_count = F.sum("anomalies_here")
    average_precision = try_divide(
        F.sum(col("anomalies_here") * precision), anomaly_count
    )
    return (
        _cumulative_counts_by_score(scored, groups)
        .groupBy(*groups)
        .agg(
            coalesce(anomaly_count, lit(0)).alias("anomalies"),
            coalesce(F.sum("normals_here"), lit(0)).alias("normals"),
            _roc_auc(),
            average_precision.alias("average_precision"),
        )
    )


def summarize_detection(
    scored: DataFrame,
    settings: Settings,
    groups: Sequence[str] = (),
    extra_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and ROC AUC per group and setting.

    ``scored`` is scanned once, since all metrics derive from the class counts per distinct score.
    A setting comes from ``contamination_settings`` or is a predicate on the raw score and
    ``groups``. Each predicate in ``extra_counts`` may use any columns and adds a matching-row count.
    """
    extra_counts = extra_counts or {}
    setting_aggs = [
        [
            lit(name).alias("setting"),
            *_confusion_counts(is_alert, col("anomalies_here"), col("normals_here")),
            _roc_auc(),
            *(
                F.sum(f"{count_name}_here").alias(count_name)
                for count_name in extra_counts
            ),
        ]
        for name, is_alert in settings.items()
    ]
    summary = aggregate_rows(
        _cumulative_counts_by_score(scored, groups, extra_counts), setting_aggs, groups
    )
    count_cols = ["n_rows", "actual_anomalies", "alerts"]
    metric_cols = ["precision", "recall", "roc_auc"]
    return _with_metrics(summary).select(
        *groups,
        "setting",
        *count_cols,
        *CONFUSION_MATRIX_CELLS,
        *metric_cols,
        *extra_counts,
    )


def contamination_settings(*contaminations: Contamination) -> Settings:
    """Build ``summarize_detection`` settings that flag each group's scores like ``with_risk``."""

    def is_outlier(contamination: Contamination) -> Column:
        if contamination == AUTO:
            return col(RAW_SCORE) > AUTO_THRESHOLD
        inlier_ratio = inlier_fraction(contamination)
        n_rows = (col("all_anomalies") + col("all_normals")).cast("decimal(19)")
        n_below = n_rows - col("anomalies") - col("normals")
        return (
            n_below * inlier_ratio.denominator > (n_rows - 1) * inlier_ratio.numerator
        )

    return {
        str(contamination): is_outlier(contamination)
        for contamination in contaminations
    }
