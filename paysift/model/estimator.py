"""The Isolation Forest as a stage of a ``pyspark.ml`` Pipeline."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasSeed
from pyspark.sql import DataFrame

from paysift.model.fitting import fit_with_threshold
from paysift.model.forest import Forest, ForestSettings
from paysift.operators.risk import CONTAMINATION


class IsolationForestModel(Model):
    """Adds the raw score, the threshold and the outlier flag. Save it with ``forest.to_table``."""

    def __init__(self, forest: Forest):
        super().__init__()
        self.forest = forest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.forest.flag(dataset)


class IsolationForest(Estimator[IsolationForestModel], HasInputCols, HasSeed):
    """Fits a forest and its threshold on the numeric ``inputCols``.

    Each row must have a unique ``transaction_id``, which is used as the sampling key for each tree.
    """

    numTrees = Param(Params._dummy(), "numTrees", "trees to grow", TypeConverters.toInt)
    maxSamples = Param(
        Params._dummy(), "maxSamples", "rows per tree", TypeConverters.toInt
    )
    contamination = Param(
        Params._dummy(), "contamination", "share of rows to flag, or 'auto'"
    )

    def __init__(self, **params):
        super().__init__()
        defaults = ForestSettings()
        self._setDefault(
            numTrees=defaults.n_trees,
            maxSamples=defaults.max_samples,
            seed=defaults.seed,
            inputCols=list(defaults.features),
            contamination=CONTAMINATION,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> IsolationForestModel:
        settings = ForestSettings(
            n_trees=self.getOrDefault(self.numTrees),
            max_samples=self.getOrDefault(self.maxSamples),
            seed=self.getSeed(),
            features=tuple(self.getInputCols()),
        )
        contamination = self.getOrDefault(self.contamination)
        return IsolationForestModel(
            fit_with_threshold(dataset, settings, contamination)
        )
