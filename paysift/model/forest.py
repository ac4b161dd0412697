"""Fitted Isolation Forest model: scoring, and serialization to and from a table."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, sort_array, struct

from paysift.model.tree_kernel import (
    expected_path_length,
    index_leaves,
    mean_path_lengths,
)
from paysift.operators.features import model_value
from paysift.schema import FEATURES, OUTLIER_FLAG, RAW_SCORE
from paysift.sources.scratch import checkpoint

PATH_SUM, PASS_SUM = "_path_sum", "_pass_sum"

# The scoring index uses about 250 bytes per node, so this limits it to roughly 60 MB per task.
_NODES_PER_PASS = 250_000


@dataclass(frozen=True)
class ForestSettings:
    n_trees: int = 300
    max_samples: int = 256
    seed: int = 42
    features: tuple[str, ...] = FEATURES

    def __post_init__(self):
        if min(self.n_trees, self.max_samples, len(self.features)) < 1:
            raise ValueError(
                "a forest needs at least one tree, one sample and one feature"
            )


@dataclass(frozen=True, eq=False)
class Forest:
    """Isolation trees fitted on ``sample_size`` rows each, with an optional alert ``threshold``."""

    nodes: pa.Table
    settings: ForestSettings
    sample_size: int
    training_rows: int | None = None
    threshold: float | None = None

    @classmethod
    def from_table(cls, trees_df: DataFrame) -> "Forest":
        """Load a forest from one row per tree, using default settings if the table has none."""
        nodes = tree_nodes(trees_df).toArrow()
        metadata = (
            trees_df.drop("nodes").first() if "settings" in trees_df.columns else None
        )
        if metadata is None:
            return cls(nodes, ForestSettings(), ForestSettings.max_samples)
        params = metadata.settings.asDict() | {
            "features": tuple(metadata.settings.features)
        }
        settings = ForestSettings(**params)
        return cls(
            nodes,
            settings,
            metadata.sample_size,
            metadata.training_rows,
            metadata.threshold,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to one row per tree, repeating the metadata so one write saves the model."""
        settings = asdict(self.settings) | {"features": list(self.settings.features)}
        node = struct("node_no", "feature", "split_value", "n_rows")
        nodes_by_tree = spark.createDataFrame(self.nodes).groupBy("tree_id")
        trees_df = nodes_by_tree.agg(sort_array(collect_list(node)).alias("nodes"))
        return trees_df.withColumns(
            {
                "settings": struct(
                    *(lit(v).alias(name) for name, v in settings.items())
                ),
                "sample_size": lit(self.sample_size),
                "training_rows": lit(self.training_rows).cast("bigint"),
                "threshold": lit(self.threshold).cast("double"),
            }
        )

    @property
    def tree_ids(self) -> list[int]:
        """Sorted ids of the trees that have a root node."""
        return sorted(
            self.nodes.filter(pc.field("node_no") == 1)["tree_id"].unique().to_pylist()
        )

    def only(self, tree_ids: Iterable[int]) -> "Forest":
        """Return a forest containing only the given trees."""
        return replace(
            self, nodes=self.nodes.filter(pc.field("tree_id").isin(list(tree_ids)))
        )

    def path_length(self, overrides: Mapping[str, float] | None = None) -> Column:
        """Return each row's mean path length, holding any features in ``overrides`` constant."""
        overrides = overrides or {}
        return self._path_length_udf(
            *(
                lit(float(overrides[name])) if name in overrides else model_value(name)
                for name in self.settings.features
            )
        )

    def score(self, path_length: Column | None = None) -> Column:
        """Return the raw anomaly score in (0, 1]. Shorter paths give higher scores."""
        expected_length = expected_path_length(self.sample_size)
        if not expected_length:
            return lit(0.5)
        return F.pow(
            2.0,
            (self.path_length() if path_length is None else path_length)
            / -expected_length,
        )

    def scorable(self, df: DataFrame) -> DataFrame:
        """Return ``df``, or an empty DataFrame with its schema if the forest has no trees."""
        return df if self.tree_ids else df.limit(0)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the raw score without a shuffle. Only feature columns are sent to Python workers.

        A forest too large for task memory is evaluated in multiple passes over batches of trees.
        """
        if self.nodes.num_rows <= _NODES_PER_PASS:
            return self.scorable(df).withColumn(RAW_SCORE, self.score())
        n_trees = len(self.tree_ids)
        for _, paths_df in self.in_passes(
            df, max(n_trees * _NODES_PER_PASS // self.nodes.num_rows, 1)
        ):
            df = paths_df
        scored_df = df.withColumn(RAW_SCORE, self.score(col(PATH_SUM) / n_trees))
        return scored_df.drop(PATH_SUM, PASS_SUM)

    def in_passes(
        self, df: DataFrame, trees_per_pass: int
    ) -> Iterator[tuple[int, DataFrame]]:
        """Lazily evaluate trees in batches, yielding the running tree count and checkpointed rows.

        ``PATH_SUM`` holds each row's total path length over all trees evaluated so far, and
        ``PASS_SUM`` the total for the latest pass only.
        """
        paths_df = df.withColumn(PATH_SUM, lit(0.0))
        n_evaluated = 0
        for tree_ids in batched(self.tree_ids, trees_per_pass):
            paths_df = paths_df.withColumn(
                PASS_SUM, self.only(tree_ids).path_length() * len(tree_ids)
            )
            paths_df = checkpoint(
                paths_df.withColumn(PATH_SUM, col(PATH_SUM) + col(PASS_SUM))
            )
            n_evaluated += len(tree_ids)
            yield n_evaluated, paths_df

    def flag(self, df: DataFrame) -> DataFrame:
        """Add the raw score, the ``threshold`` and an outlier flag for scores strictly above it."""
        threshold = lit(self.threshold).cast("double")
        is_outlier = col(RAW_SCORE) > threshold
        return self.transform(df).withColumns(
            {"threshold": threshold, OUTLIER_FLAG: is_outlier.cast("bigint")}
        )

    @cached_property
    def _path_length_udf(self):
        index = index_leaves(self.nodes, self.settings.features)

        @arrow_udf("double")
        def forest_path_length(*features: pa.Array) -> pa.Array:
            return pa.array(
                mean_path_lengths(index, [values.to_numpy() for values in features])
            )

        # Stop the optimizer from duplicating the UDF call in every filter and column that uses it.
        return forest_path_length.asNondeterministic()


def tree_nodes(trees_df: DataFrame) -> DataFrame:
    """Explode a table of trees into one row per node."""
    return trees_df.selectExpr("tree_id", "inline(nodes)")
