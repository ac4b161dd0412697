"""Queries for Isolation Forest training, scoring and experiments."""

from pyspark.sql import DataFrame, SparkSession

from paysift.model import experiments
from paysift.model.fitting import fit_forest
from paysift.model.forest import Forest, tree_nodes
from paysift.operators.evaluation import contamination_settings, summarize_detection
from paysift.operators.features import sanitize_features
from paysift.operators.records import conform_to_bronze
from paysift.operators.risk import AUTO, CONTAMINATION, with_risk
from paysift.plans.end_to_end import run_detection
from paysift.plans.modelling import (
    load_model,
    save_model,
    score_delivery,
    train_and_publish,
    train_and_save,
)
from paysift.queries.features import MODEL_INPUT_SQL
from paysift.queries.inputs import DELIVERY_TIME, Inputs
from paysift.schema import FEATURES, LABEL, QUEUE_RANK, RAW_SCORE
from paysift.sources.scratch import checkpoint
from paysift.sources.warehouse import Warehouse

SEEDS = (42, 43, 44, 45, 46)
TREE_COUNTS = (100, 300)
SAMPLE_SIZES = (64, 256, 1024)

_EXPECTED_PATH_LENGTH_SQL = "(2 * (ln(255) + 0.5772156649) - 2 * 255 / 256)"

# SQL template: traverses every saved tree for each row in {rows}, which must have a case_id.
_PATHS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT tree_id, unnest(nodes, recursive := true) FROM forest_trees),
walk AS (
    SELECT case_id, {", ".join(FEATURES)}, nodes.*, 0 AS depth
    FROM {{rows}} JOIN nodes ON node_no = 1
    UNION ALL
    SELECT case_id, {", ".join(FEATURES)}, child.*, depth + 1
    FROM walk JOIN nodes child ON child.tree_id = walk.tree_id
     AND child.node_no = 2 * walk.node_no + (walk.split_value < CASE walk.feature
         {" ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES)} END)::INT)
SELECT case_id, tree_id, depth + if(n_rows <= 2, n_rows - 1,
       2 * (ln(greatest(n_rows - 1, 1)) + 0.5772156649) - 2 * (n_rows - 1) / n_rows) AS path
FROM walk WHERE feature IS NULL"""

_ALL_PATHS_SQL = _PATHS_SQL.format(
    rows=f"(SELECT *, transaction_id AS case_id FROM ({MODEL_INPUT_SQL}))"
)


def _load_training_data(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return checkpoint(
        Inputs(spark, data_dir)
        .features()
        .select("transaction_id", *FEATURES, *extra_cols)
    )


def _load_saved_forest(inputs: Inputs) -> Forest:
    return Forest.from_table(inputs.table("forest_trees"))


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 300 isolation trees on the features, save them, and return the saved nodes.

    Each tree is fitted on a sample of 256 rows. The model table also stores the feature names and
    hyperparameters, so scoring needs no other artifacts.
    """
    warehouse = Warehouse.scratch(spark)
    save_model(warehouse, fit_forest(_load_training_data(spark, data_dir)))
    return tree_nodes(warehouse.model.read())


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the feature table and return each row's raw score, risk and outlier flag.

    Scores are independent of row order and labels.
    """
    features_df = Inputs(spark, data_dir).warehouse_with_features().features.read()
    training_df = sanitize_features(
        features_df.select("transaction_id", *FEATURES), ["amount_deviation_ratio"]
    )
    return with_risk(checkpoint(fit_forest(training_df).transform(training_df)))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score without labels, then evaluate against them at 3% and automatic contamination.

    Both result rows use the same forest, so they have the same ROC AUC.
    """
    training_df = _load_training_data(spark, data_dir, LABEL)
    scored_df = fit_forest(training_df).transform(training_df)
    return summarize_detection(scored_df, contamination_settings(CONTAMINATION, AUTO))


def _warehouse_after_training(inputs: Inputs) -> Warehouse:
    warehouse = inputs.warehouse_with_features()
    train_and_publish(warehouse)
    return warehouse


def train_and_publish_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model job on a stored feature table: fit, score, report, and publish the top 3%.

    Returns the stored queue in rank order; ``model_run_report`` returns the report.
    """
    return (
        _warehouse_after_training(Inputs(spark, data_dir))
        .queue.read()
        .orderBy(QUEUE_RANK)
    )


def model_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report that the model job stores with the queue, one metric per row.

    It includes the row counts, missing values, feature statistics, label distribution and
    confusion matrix counts needed to sign off the run.
    """
    return _warehouse_after_training(Inputs(spark, data_dir)).model_report.read()


def files_to_analyst_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job: append the landing files to the existing bronze and publish a new queue.

    Silver, features and the forest are rebuilt from both existing and new transactions. Bronze
    keeps its declared schema; ``evolving_feed_to_queue`` runs the same job with schema evolution.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.bronze.replace(conform_to_bronze(inputs.table("bronze_transactions")))
    landing_dir = inputs.landing_folder()
    return run_detection(
        spark,
        landing_dir,
        warehouse.namespace,
        ingested_at=DELIVERY_TIME,
        infer_fields=False,
    )


def score_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score newly landed transactions with a previously saved forest and threshold.

    New rows do not affect the threshold, so an alert rate above 3% signals a real change in
    behaviour.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_layers()
    train_and_save(warehouse)
    score_delivery(warehouse, inputs.delivery(), load_model(warehouse))
    return warehouse.delivery_scores.read().drop(
        "transaction_timestamp", "training_rows"
    )


def saved_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's mean path length and raw score from the saved forest.

    No fitting or random sampling is involved, so the scores are reproducible.
    """
    inputs = Inputs(spark, data_dir)
    forest = _load_saved_forest(inputs)
    path_lengths_df = forest.scorable(inputs.features()).select(
        "transaction_id", forest.path_length().alias("mean_path_length")
    )
    return path_lengths_df.withColumn(
        RAW_SCORE, forest.score(path_lengths_df["mean_path_length"])
    )


SAVED_FOREST_SCORES_SQL = f"""
SELECT case_id AS transaction_id, avg(path) AS mean_path_length,
       pow(2, -mean_path_length / {_EXPECTED_PATH_LENGTH_SQL}) AS anomaly_score_raw
FROM ({_ALL_PATHS_SQL}) GROUP BY case_id"""


def alert_feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain scores above 0.5 by rescoring with one feature at a time set to its baseline value.

    The feature that causes the largest score drop is the one to investigate.
    """
    inputs = Inputs(spark, data_dir)
    return experiments.attribute_alerts(_load_saved_forest(inputs), inputs.features())


ALERT_FEATURE_ATTRIBUTION_SQL = f"""
WITH alerts AS (
    SELECT * FROM ({MODEL_INPUT_SQL}) JOIN ({SAVED_FOREST_SCORES_SQL}) USING (transaction_id)
    WHERE anomaly_score_raw > 0.5
), cases AS ({
    " UNION ALL ".join(
        f'''SELECT * REPLACE ({value}::DOUBLE AS {name}), '{name}' AS changed,
                   {name} AS feature_value, [transaction_id, '{name}'] AS case_id FROM alerts'''
        for name, value in experiments.BASELINE_VALUES.items()
    )
})
SELECT transaction_id, changed AS feature, feature_value, anomaly_score_raw,
       pow(2, -avg(path) / {_EXPECTED_PATH_LENGTH_SQL}) AS score_if_neutral
FROM cases JOIN ({_PATHS_SQL.format(rows="cases")}) USING (case_id) GROUP BY ALL"""


def forest_tree_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the score change per 25 additional saved trees until its mean falls below 0.001.

    Scoring cost is linear in the tree count, so the last row gives the smallest adequate forest.
    """
    inputs = Inputs(spark, data_dir)
    return experiments.tree_convergence(_load_saved_forest(inputs), inputs.features())


FOREST_TREE_CONVERGENCE_SQL = f"""
WITH parts AS (
    SELECT tree_id, ((row_number() OVER (ORDER BY tree_id) + 24) // 25)::INT AS round_no
    FROM forest_trees
), scores AS (
    SELECT case_id, round_no, (sum(count(*)) OVER so_far)::INT AS n_trees,
           pow(2, -sum(sum(path)) OVER so_far / n_trees / {_EXPECTED_PATH_LENGTH_SQL}) AS score
    FROM ({_ALL_PATHS_SQL}) JOIN parts USING (tree_id) GROUP BY case_id, round_no
    WINDOW so_far AS (PARTITION BY case_id ORDER BY round_no)
), steps AS (
    SELECT round_no, n_trees, avg(score) AS mean_score, avg(change) AS mean_change,
           max(change) AS max_change, coalesce(mean_change < 0.001, false) AS converged
    FROM (SELECT *, abs(score - lag(score) OVER (PARTITION BY case_id ORDER BY round_no)) AS change
          FROM scores)
    GROUP BY round_no, n_trees)
SELECT * FROM steps
WHERE round_no <= ALL (SELECT round_no FROM steps WHERE converged)"""


def forest_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's min, mean and max score and flag frequency across five seeds.

    An alert raised by only one forest is likely to be random noise.
    """
    return experiments.seed_stability(_load_training_data(spark, data_dir), SEEDS)


def forest_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detection metrics for the full forest and five forests that each omit one feature.

    A feature is useful if removing it lowers the ROC AUC or changes the alerts.
    """
    return experiments.feature_ablation(_load_training_data(spark, data_dir, LABEL))


def forest_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search tree counts (100, 300) and sample sizes (64, 256, 1024); flag the best AUC."""
    training_df = _load_training_data(spark, data_dir, LABEL)
    return experiments.parameter_search(training_df, TREE_COUNTS, SAMPLE_SIZES)


def forest_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month with a forest and threshold fitted only on earlier months.

    This matches production use and is a fairer test than scoring the training data.
    """
    training_df = _load_training_data(spark, data_dir, LABEL, "transaction_timestamp")
    return experiments.monthly_backtest(training_df)
