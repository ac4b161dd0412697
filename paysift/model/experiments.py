"""Model experiments: alert attribution and sensitivity to hyperparameters.

``features_df`` holds the feature rows. Experiments that fit forests scan it several times, so pass
a table or a checkpoint. Each experiment fits its forests in one job and scores with them together.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import accumulate, batched, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    avg,
    coalesce,
    col,
    date_from_unix_date,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    unix_date,
    when,
)

from paysift.functions.times import utc_month
from paysift.model.fitting import TrainingSpec, fit_forests
from paysift.model.forest import PASS_SUM, PATH_SUM, Forest, ForestSettings
from paysift.operators.distribution import exact_quantiles_by_group
from paysift.operators.evaluation import contamination_settings, summarize_detection
from paysift.operators.features import sanitize_features
from paysift.operators.frames import union_all
from paysift.operators.ordering import top_k_rows
from paysift.operators.risk import AUTO_THRESHOLD, CONTAMINATION, inlier_fraction
from paysift.schema import FEATURES, LABEL, RAW_SCORE
from paysift.sources.scratch import checkpoint

# Feature values of a typical first transaction.
BASELINE_VALUES = dict.fromkeys(FEATURES, 1.0) | {"is_new_country": 0.0}

_COUNT_COLUMNS = ("n_rows", "actual_anomalies", "alerts")
_QUALITY_METRICS = ("precision", "recall", "roc_auc")
_MONTHS_PER_PASS = 12
# Placeholder used when there are no test months, so the empty result still has the right schema.
_MIN_MONTH_SENTINEL = -(10**9)


def attribute_alerts(
    forest: Forest,
    features_df: DataFrame,
    threshold: float = AUTO_THRESHOLD,
    baseline: Mapping[str, float] = BASELINE_VALUES,
) -> DataFrame:
    """Rescore each alert once per feature, with only that feature set to its baseline value."""
    features = forest.settings.features
    counterfactuals = [
        struct(
            lit(name).alias("feature"),
            col(name).alias("feature_value"),
            forest.score(forest.path_length({name: baseline[name]})).alias(
                "score_if_neutral"
            ),
        )
        for name in features
    ]
    return (
        forest.transform(
            sanitize_features(features_df.select("transaction_id", *features), features)
        )
        .filter(col(RAW_SCORE) > threshold)
        .withColumn("trials", array(*counterfactuals))
        .select("transaction_id", RAW_SCORE, inline("trials"))
        .select(
            "transaction_id", "feature", "feature_value", RAW_SCORE, "score_if_neutral"
        )
    )


def tree_convergence(
    forest: Forest,
    features_df: DataFrame,
    trees_per_step: int = 25,
    tolerance: float = 0.001,
) -> DataFrame:
    """Track score changes as trees are added, until the mean change falls below ``tolerance``.

    Path lengths accumulate per row across steps, so each tree is evaluated at most once and the
    trees remaining after convergence are skipped.
    """
    steps, prev_n_trees = [], 0
    for n_trees, paths_df in forest.in_passes(
        features_df.select(*forest.settings.features), trees_per_step
    ):
        score = forest.score(col(PATH_SUM) / n_trees)
        prev_path_length = try_divide(col(PATH_SUM) - col(PASS_SUM), lit(prev_n_trees))
        change = F.abs(score - forest.score(prev_path_length))
        mean_score, mean_change, max_change = paths_df.agg(
            avg(score), avg(change), F.max(change)
        ).first()
        if mean_score is None:
            break
        converged = prev_n_trees > 0 and mean_change < tolerance
        steps.append(
            (len(steps) + 1, n_trees, mean_score, mean_change, max_change, converged)
        )
        if converged:
            break
        prev_n_trees = n_trees
    return features_df.sparkSession.createDataFrame(
        steps,
        """round_no int, n_trees int, mean_score double, mean_change double, max_change double,
           converged boolean""",
    )


def _fill_missing_variants(
    summary_df: DataFrame, variants: Sequence[ForestSettings]
) -> DataFrame:
    """Add a row for each variant with no scored rows, with zero metrics and a null ROC AUC."""
    variants_df = summary_df.sparkSession.range(0, len(variants), 1, 1).selectExpr(
        "int(id) AS variant"
    )
    fill_columns = [name for name in summary_df.columns if name != "roc_auc"]
    return variants_df.join(summary_df, "variant", "left").fillna(0, fill_columns)


def _score_variants(
    features_df: DataFrame, passthrough_column: str, variants: Sequence[ForestSettings]
) -> DataFrame:
    """Fit one forest per variant and return ``passthrough_column`` with an array of ``scores``."""
    n_rows = features_df.count()
    forests = fit_forests(
        [TrainingSpec(features_df, n_rows, settings) for settings in variants]
    )
    return features_df.select(
        passthrough_column,
        array(*(forest.score() for forest in forests)).alias("scores"),
    )


def _explode_variant_scores(scored_df: DataFrame) -> DataFrame:
    return scored_df.select("*", posexplode("scores").alias("variant", RAW_SCORE))


def _with_outlier_flags(scored_df: DataFrame, contamination: float) -> DataFrame:
    """Add a ``flags`` array marking the scores above their variant's outlier threshold."""
    scored_df = checkpoint(scored_df)
    probabilities = [inlier_fraction(contamination)]
    quantiles = exact_quantiles_by_group(
        _explode_variant_scores(scored_df), RAW_SCORE, "variant", probabilities
    )
    flags = [
        col("scores")[variant] > q.lower for variant, (q,) in sorted(quantiles.items())
    ]
    return scored_df.withColumn("flags", array(*flags).cast("array<boolean>"))


def seed_stability(
    features_df: DataFrame,
    seeds: Sequence[int],
    settings: ForestSettings = ForestSettings(),
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Summarize how each transaction's score varies across forests fitted with different seeds."""
    variants = [replace(settings, seed=seed) for seed in seeds]
    min_score = array_min("scores")
    max_score = array_max("scores")
    mean_score = sum(col("scores")[i] for i in range(len(seeds))) / len(seeds)
    return _with_outlier_flags(
        _score_variants(features_df, "transaction_id", variants), contamination
    ).select(
        "transaction_id",
        min_score.alias("min_score"),
        # Clamp, since rounding error can push the mean of equal scores outside [min, max].
        least(greatest(mean_score, min_score), max_score).alias("mean_score"),
        max_score.alias("max_score"),
        size(array_remove("flags", False)).alias("times_flagged"),
    )


def feature_ablation(
    features_df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Compare detection metrics and alert overlap with the full model, dropping each feature in turn."""
    dropped_features = ["none", *settings.features]
    variants = [
        replace(
            settings,
            features=tuple(name for name in settings.features if name != dropped),
        )
        for dropped in dropped_features
    ]
    flagged_df = _explode_variant_scores(
        _with_outlier_flags(
            _score_variants(features_df, LABEL, variants), contamination
        )
    )
    overlap = {"shared_alerts": get("flags", 0) & get("flags", "variant")}
    summary_df = summarize_detection(
        flagged_df, contamination_settings(contamination), ["variant"], overlap
    )
    return _fill_missing_variants(summary_df, variants).select(
        get(lit(dropped_features), "variant").alias("left_out"),
        *_COUNT_COLUMNS,
        *overlap,
        *_QUALITY_METRICS,
    )


def parameter_search(
    features_df: DataFrame,
    tree_counts: Sequence[int],
    sample_sizes: Sequence[int],
    settings: ForestSettings = ForestSettings(),
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Grid search over tree counts and sample sizes. Ties in ROC AUC go to the smallest model."""
    variants = [
        replace(settings, n_trees=n_trees, max_samples=sample_size)
        for n_trees, sample_size in product(tree_counts, sample_sizes)
    ]
    scored_df = _explode_variant_scores(_score_variants(features_df, LABEL, variants))
    summary_df = summarize_detection(
        scored_df, contamination_settings(contamination), ["variant"]
    )
    summary_df = _fill_missing_variants(summary_df, variants).select(
        get(lit([variant.n_trees for variant in variants]), "variant").alias("n_trees"),
        get(lit([variant.max_samples for variant in variants]), "variant").alias(
            "max_samples"
        ),
        *_COUNT_COLUMNS,
        *_QUALITY_METRICS,
    )
    sort_keys = [isnull("roc_auc"), -col("roc_auc"), col("n_trees"), col("max_samples")]
    ranked_df = top_k_rows(summary_df, len(variants), "place", sort_keys)
    return ranked_df.select(*summary_df.columns, (col("place") == 1).alias("is_best"))


def monthly_backtest(
    features_df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Evaluate each month after the first with a forest and threshold fitted on all prior months.

    Months are processed in batches of twelve to bound the number of forests in memory.
    """
    dated_df = features_df.withColumn(
        "month", unix_date(utc_month("transaction_timestamp"))
    )
    counts_by_month = dict(sorted(dated_df.groupBy("month").count().collect()))
    train_counts = list(
        zip(list(counts_by_month)[1:], accumulate(counts_by_month.values()))
    )
    batches = batched(train_counts or [(_MIN_MONTH_SENTINEL, 0)], _MONTHS_PER_PASS)
    scored_df = union_all(
        _score_test_months(dated_df, dict(batch), settings, contamination)
        for batch in batches
    )

    alert_conditions = {"own threshold": col(RAW_SCORE) > col("threshold")}
    return summarize_detection(
        scored_df, alert_conditions, ["test_month", "train_rows", "threshold"]
    ).select(
        date_from_unix_date("test_month").alias("test_month"),
        "train_rows",
        col("n_rows").alias("test_rows"),
        "actual_anomalies",
        "threshold",
        "alerts",
        *_QUALITY_METRICS,
    )


def _score_test_months(
    dated_df: DataFrame,
    train_counts: Mapping[int, int],
    settings: ForestSettings,
    contamination: float,
) -> DataFrame:
    """Score each test month's rows, using a forest and threshold fitted on all earlier rows.

    Each month is keyed by its first day, in days since the Unix epoch.
    """
    month = col("month")
    test_month = col("test_month")
    forests = fit_forests(
        [
            TrainingSpec(dated_df.filter(month < start), n_rows, settings)
            for start, n_rows in train_counts.items()
        ]
    )
    fold_dfs = (
        forest.transform(dated_df.filter(month <= start)).withColumn(
            "test_month", lit(start)
        )
        for start, forest in zip(train_counts, forests)
    )
    scored_df = checkpoint(
        union_all(fold_dfs).select("test_month", "month", LABEL, RAW_SCORE)
    )
    quantiles = exact_quantiles_by_group(
        scored_df.filter(month < test_month),
        RAW_SCORE,
        "test_month",
        [inlier_fraction(contamination)],
    )

    def lookup_by_month(values: Mapping[int, float], data_type: str) -> Column:
        cases = (when(test_month == start, value) for start, value in values.items())
        return coalesce(*cases, lit(None)).cast(data_type)

    return scored_df.filter(month == test_month).withColumns(
        {
            "train_rows": lookup_by_month(train_counts, "bigint"),
            "threshold": lookup_by_month(
                {start: q.value for start, (q,) in quantiles.items()}, "double"
            ),
        }
    )
