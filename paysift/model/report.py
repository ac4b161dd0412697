"""Training run report: input statistics and evaluation metrics against the labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnan,
    lit,
    percentile_approx,
    stddev_samp,
)

from paysift.functions.numbers import ratio_or_zero
from paysift.operators.evaluation import CONFUSION_MATRIX_CELLS, is_anomaly
from paysift.operators.features import model_value
from paysift.operators.frames import aggregate_rows, coalesce_for_sketch
from paysift.operators.profiling import SKETCH_ACCURACY
from paysift.schema import FEATURES, LABEL, RAW_SCORE


def build_run_report(
    scored_df: DataFrame, queue_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build a report with one metric per row, keyed by ``section``, ``subject`` and ``measure``.

    The sections cover row counts, missing values before imputation, model input statistics, the
    queue's confusion matrix and the label distribution. All but the last come from a single
    aggregation. Unlabelled rows count as anomalies, so precision and recall are meaningful only
    if ``labelled_rows`` is close to the total row count.
    """
    n_alerts, min_alert_score = queue_df.agg(count("*"), F.min(RAW_SCORE)).first()
    is_alert = coalesce(col(RAW_SCORE) >= min_alert_score, lit(False))
    metrics = {
        ("rows", "features"): {"row_count": count("*")},
        ("rows", "queue"): {"row_count": lit(n_alerts)},
        **{
            ("missing", name): {"missing_rows": _count_missing(col(name))}
            for name in features
        },
        **{
            ("statistics", name): _summary_statistics(col(f"_{name}"))
            for name in features
        },
        ("evaluation", "queue"): _evaluation_metrics(is_alert),
    }
    metric_rows = [
        _metric_columns(section, lit(subject), measure, value)
        for (section, subject), measures in metrics.items()
        for measure, value in measures.items()
    ]
    model_inputs_df = scored_df.withColumns(
        {f"_{name}": model_value(name) for name in features}
    )
    label_columns = _metric_columns("labels", col(LABEL), "transactions", col("count"))
    label_counts_df = scored_df.groupBy(LABEL).count().select(label_columns)
    return aggregate_rows(coalesce_for_sketch(model_inputs_df), metric_rows).union(
        label_counts_df
    )


def _metric_columns(
    section: str, subject: Column, measure: str, value: Column
) -> list[Column]:
    return [
        lit(section).alias("section"),
        subject.alias("subject"),
        lit(measure).alias("measure"),
        value.cast("double").alias("value"),
    ]


def _count_missing(value: Column) -> Column:
    return count_if(value.isNull() | isnan(value))


def _summary_statistics(value: Column) -> dict[str, Column]:
    quartiles = percentile_approx(value, [0.25, 0.5, 0.75], SKETCH_ACCURACY)
    return {
        "n_rows": count("*"),
        "mean_value": avg(value),
        "std_value": stddev_samp(value),
        "min_value": F.min(value),
        **{name: get(quartiles, i) for i, name in enumerate(["p25", "p50", "p75"])},
        "max_value": F.max(value),
    }


def _evaluation_metrics(is_alert: Column) -> dict[str, Column]:
    actuals = is_anomaly(), ~is_anomaly()
    cells = [
        count_if(predicted & actual)
        for predicted in (is_alert, ~is_alert)
        for actual in actuals
    ]
    true_positives, false_positives, false_negatives, _ = cells
    return dict(zip(CONFUSION_MATRIX_CELLS, cells)) | {
        "precision": ratio_or_zero(true_positives, true_positives + false_positives),
        "recall": ratio_or_zero(true_positives, true_positives + false_negatives),
        "labelled_rows": count(LABEL),
    }
