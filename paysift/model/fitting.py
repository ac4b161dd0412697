"""Fit forests on Spark: sample rows for all trees in one pass, then grow the trees in parallel.

All randomness derives from hashes of the seed and the transaction ids, so fitting is deterministic
regardless of row order, partitioning or task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from paysift.model.forest import Forest, ForestSettings
from paysift.model.tree_kernel import NODE_SCHEMA, grow_tree
from paysift.operators.features import model_value
from paysift.operators.frames import union_all
from paysift.operators.risk import CONTAMINATION, Contamination, outlier_threshold
from paysift.schema import RAW_SCORE
from paysift.sources.scratch import checkpoint


@dataclass(frozen=True)
class TrainingSpec:
    """Training data and settings for one forest. Expects ``n_rows`` feature rows with unique ids."""

    rows: DataFrame
    n_rows: int
    settings: ForestSettings

    @property
    def sample_size(self) -> int:
        return min(self.settings.max_samples, self.n_rows)

    def candidates(self) -> DataFrame:
        """Oversample candidate rows for each tree, avoiding a cross join of rows and trees.

        Each round hashes the rows into buckets, one per tree. The expected bucket size is over ten
        standard deviations above the sample size, so every bucket has enough rows. A large table
        fills all buckets in one round and most of its rows are filtered out before the shuffle;
        a small one is rehashed in further rounds until every tree has a bucket.
        """
        n_trees = self.settings.n_trees
        sample_size = self.sample_size
        n_buckets = max(
            1, self.n_rows // (sample_size + 12 * math.isqrt(sample_size) + 100)
        )
        rounds = sequence(lit(0), lit(math.ceil(n_trees / n_buckets) - 1))
        seed = lit(self.settings.seed).cast("bigint")
        return (
            self.rows.select(
                "transaction_id",
                array(*map(model_value, self.settings.features)).alias("features"),
                explode(rounds).alias("deal"),
            )
            .withColumn("draw", xxhash64(seed, "deal", "transaction_id"))
            .withColumn("tree_id", col("deal") * n_buckets + pmod("draw", n_buckets))
            .where(col("tree_id") < n_trees)
            .select("tree_id", "draw", "features")
        )


def fit_forests(specs: Sequence[TrainingSpec]) -> list[Forest]:
    """Fit several forests in one Spark job.

    Each tree uses the rows with the lowest hashes in its bucket, a uniform sample without
    replacement. Only the nodes are collected to the driver, and the settings bound their number.
    """
    forest_params = [
        (spec.sample_size, spec.settings.features, spec.settings.seed) for spec in specs
    ]

    def fit_tree(key: tuple[pa.Scalar, ...], candidates: pa.Table) -> pa.Table:
        forest_no, tree_id = (part.as_py() for part in key)
        sample_size, features, seed = forest_params[forest_no]
        sample = pc.list_flatten(
            candidates.sort_by("draw")["features"][:sample_size]
        ).to_numpy()
        nodes = grow_tree(
            tree_id, np.reshape(sample, (sample_size, len(features))), features, seed
        )
        return nodes.append_column("forest_no", pa.repeat(key[0], nodes.num_rows))

    candidates_df = union_all(
        spec.candidates().withColumn("forest_no", lit(forest_no))
        for forest_no, spec in enumerate(specs)
    )
    n_trees = sum(spec.settings.n_trees for spec in specs)
    n_partitions = min(
        n_trees, candidates_df.sparkSession.sparkContext.defaultParallelism
    )
    nodes = (
        candidates_df.repartition(n_partitions, "forest_no", "tree_id")
        .groupBy("forest_no", "tree_id")
        .applyInArrow(
            fit_tree, from_arrow_schema(NODE_SCHEMA).add("forest_no", "integer")
        )
        .toArrow()
    )
    return [
        Forest(
            nodes.filter(pc.field("forest_no") == i).drop_columns("forest_no"),
            spec.settings,
            spec.sample_size,
            spec.n_rows,
        )
        for i, spec in enumerate(specs)
    ]


def fit_forest(
    features_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Fit one forest using only the ids and the features in ``settings``, never the label."""
    return fit_forests([TrainingSpec(features_df, features_df.count(), settings)])[0]


def fit_with_threshold(
    features_df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    contamination: Contamination = CONTAMINATION,
) -> Forest:
    """Fit a forest and derive the alert threshold for new rows from its training scores."""
    forest = fit_forest(features_df, settings)
    threshold = outlier_threshold(
        checkpoint(forest.transform(features_df).select(RAW_SCORE)), contamination
    )
    return replace(forest, threshold=threshold and threshold.value)
