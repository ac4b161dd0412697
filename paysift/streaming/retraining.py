"""Score a stream while retraining the model in the background."""

from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paysift.model.forest import ForestSettings
from paysift.operators.risk import CONTAMINATION, Contamination
from paysift.plans.modelling import load_model, score_delivery, train_and_save
from paysift.sources.warehouse import Warehouse
from paysift.streaming.jobs import start_foreach_batch


class RetrainingScorer:
    """Scores new transactions with the latest saved model and retrains it in the background.

    Whenever batches have added transactions and no fit is running, a background thread fits a
    forest and threshold on the feature table and saves both atomically. Batches never block on
    retraining: each loads the latest committed model. Stopping loses at most the fit in progress.

    Use it as a context manager. The ``with`` block may start several streams in sequence and waits
    on exit until the last fit is saved. Set ``spark.scheduler.mode`` to FAIR so that retraining
    shares the cluster with the micro-batches.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        settings: ForestSettings = ForestSettings(),
        contamination: Contamination = CONTAMINATION,
    ):
        if not warehouse.features.exists():
            raise ValueError(
                f"{warehouse.namespace} has no features to learn from; refresh it"
            )
        self.warehouse = warehouse
        self.settings = settings
        self.contamination = contamination
        self._trainer = ThreadPoolExecutor(max_workers=1)
        self._refits: list[Future] = []

    def __enter__(self) -> "RetrainingScorer":
        if not self.warehouse.model.exists():
            train_and_save(self.warehouse, self.settings, self.contamination)
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._trainer.shutdown(cancel_futures=exc_type is not None)
        if exc_type is None:
            self.await_refits()

    def start(
        self, bronze_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start scoring a stream of records; see ``streaming.jobs`` for ``interval``."""
        return start_foreach_batch(
            self.warehouse,
            "retraining",
            bronze_df,
            self._score,
            interval,
            drop_superseded=False,
        )

    def await_refits(self) -> None:
        """Block until the saved model has been trained on every batch processed so far."""
        for future in list(self._refits):
            future.result()

    def _score(self, batch_df: DataFrame) -> None:
        score_delivery(self.warehouse, batch_df, load_model(self.warehouse))
        while self._refits and self._refits[0].done():
            self._refits.pop(0).result()
        if not self._refits:
            self.warehouse.drop_own_superseded()
        # A refit that is still queued will include this batch, so don't submit another.
        if not self._refits or self._refits[-1].running() or self._refits[-1].done():
            refit = inheritable_thread_target(self.warehouse.spark)(
                self._refit_if_grown
            )
            self._refits.append(self._trainer.submit(refit))

    def _refit_if_grown(self) -> None:
        sc = self.warehouse.spark.sparkContext
        sc.setLocalProperty("spark.scheduler.pool", "retraining")
        # Override the inherited job group, which the stream cancels when it terminates.
        sc.setJobGroup("retraining", "refit the forest")
        training_row_count = load_model(self.warehouse).training_rows or 0
        if self.warehouse.features.read().count() != training_row_count:
            train_and_save(self.warehouse, self.settings, self.contamination)
