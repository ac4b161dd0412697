"""Detect verbatim or paraphrased benchmark items in training documents.

Document passages are embedded in a latent semantic space and compared with benchmark passages by
cosine similarity. Each candidate is verified by the word-level longest common subsequence (LCS)
of the item and the surrounding text. A paraphrased match must also contain the item's answer.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from paysift.llm.batches import iter_byte_chunks, iter_chunks
from paysift.llm.corpus import (
    ROW_KEY,
    join_lookup,
    make_arrow_udf,
    row_key,
    text_or_empty,
)
from paysift.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    squared_norms,
    hashes_to_term_ids,
)
from paysift.llm.words import Words, distinct, sizes_to_offsets, plain, normalize_texts
from paysift.operators.frames import union_all
from paysift.sources.scratch import checkpoint

_LEAKS_TYPE = "array<struct<item_id: long, lcs_share: double, answer_share: double>>"
_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "lcs_share": pa.float64(),
    "answer_share": pa.float64(),
}
_BYTES_PER_CHUNK = 1 << 21
_COSINES_PER_CHUNK = 1 << 20
_PASSAGES_AT_A_TIME = (
    128  # Small enough that the vectors in a batch have similar norms.
)
_WORDS_PER_CHUNK = 1 << 13
_HASH_SLOTS = 1 << 12
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document contains a benchmark item.

    A candidate must reach ``min_cosine``, scaled down for items shorter than a passage. It is a
    leak if the LCS covers a ``verbatim`` fraction of the item's words, or a ``reworded`` fraction
    with an ``answer`` fraction of the answer's words nearby. If an item has no answer, the rarest
    third of its words is used instead. Items shorter than ``min_words`` are inconclusive and skipped.
    """

    min_cosine: float = 0.35
    verbatim: float = 0.8
    reworded: float = 0.5
    answer: float = 0.6
    min_words: int = 5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``leaks`` (sorted ``item_id``, ``lcs_share``, ``answer_share``) and ``contaminated``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. It is split into blocks of
    about ``block_bytes``, each broadcast for one pass over the documents. Null and empty texts
    never match on either side, and an empty benchmark flags no documents. Items are deduplicated.
    Documents with null or duplicate ids are searched normally.

    Texts are never truncated. Empty input returns no rows, and existing columns with the same name
    as a result column are overwritten.
    """
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty(), answer.cast("string")
    )
    items = checkpoint(items.toDF("item_id", "text", "answer"))
    space = fit_latent_space(docs, items)

    (n_bytes,) = items.agg(
        F.sum(octet_length(concat_ws(" ", "text", "answer")) + 1)
    ).first()
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    block_id = pmod(xxhash64("text"), lit(n_blocks))
    matches = union_all(
        _find_block_leaks(
            docs, BenchmarkBlock(items.filter(block_id == block).collect(), space, rule)
        )
        for block in range(n_blocks)
    )
    leaks = matches.groupBy(ROW_KEY).agg(sort_array(collect_set("leak")).alias("leaks"))
    return join_lookup(docs, leaks, row_key()).withColumns(
        {
            "leaks": coalesce("leaks", array().cast(_LEAKS_TYPE)),
            "contaminated": col("leaks").isNotNull(),
        }
    )


class BenchmarkBlock:
    """A block of benchmark items, indexed for searching within a task."""

    def __init__(self, items: Sequence[tuple], space: LatentSpace, rule: LeakRule):
        items = [
            item for item in set(items) if len(plain(item[1]).split()) >= rule.min_words
        ]
        self.space, self.rule = space, rule
        self.ids = [item_id for item_id, _, _ in items]
        self.passages = Passages([plain(text) for _, text, _ in items])
        self.n_words = np.diff(self.passages.word_offsets).tolist()
        self.answers = [
            self._answer(item_idx, item[2]) for item_idx, item in enumerate(items)
        ]
        # Rescale to compensate for projection loss and make the match threshold a dot product of 1.
        vectors = space.embed(self.passages)
        thresholds = (
            rule.min_cosine * (self.passages.sizes[:, None] / PASSAGE_WORDS) ** 0.25
        )
        vectors = (vectors / (thresholds * squared_norms(vectors) + 1e-12)).astype(
            np.float32
        )
        self.order, self.squares = _sort_by_norm_desc(vectors)
        self.vectors = vectors[self.order]

    def leaks_in(self, texts: Sequence[bytes]) -> list[list[tuple]]:
        """Return, for each text, the best match for every benchmark item it contains."""
        passages = Passages(texts)
        best = [{} for _ in texts]
        for doc_idx, item_idx, context in self._surroundings(passages):
            words = self.passages.words_of(item_idx).tolist()
            if scores := self._confirm(words, self.answers[item_idx], context.tolist()):
                best[doc_idx][item_idx] = max(
                    scores, best[doc_idx].get(item_idx, scores)
                )
        return [
            [(self.ids[item_idx], *scores) for item_idx, scores in matches.items()]
            for matches in best
        ]

    def _surroundings(
        self, passages: Passages
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (document index, item index, context words) for candidates with enough overlap.

        Word overlap is never underestimated, so this prefilter has no false negatives.
        """
        min_share = min(self.rule.reworded, self.rule.verbatim)
        doc_offsets = passages.word_offsets
        item_offsets = self.passages.word_offsets
        # Duplicates do not affect the result, so deduplicate only within chunks of bounded size.
        candidates = (
            candidate
            for batch in iter_chunks(self._candidates(passages))
            for candidate in set(batch)
        )
        for chunk in iter_chunks(
            candidates, _WORDS_PER_CHUNK, lambda candidate: self.n_words[candidate[1]]
        ):
            doc_indices, item_indices, starts = np.array(chunk).T
            sizes = item_offsets[item_indices + 1] - item_offsets[item_indices]
            padding = PASSAGE_WORDS + sizes // 4
            bounds = doc_offsets[doc_indices] + np.array(
                [starts - padding, starts + sizes + padding]
            )
            lower, upper = bounds.clip(
                doc_offsets[doc_indices], doc_offsets[doc_indices + 1]
            )
            occupied = np.zeros(len(chunk) * _HASH_SLOTS, bool)
            occupied[_hash_slots(passages.hashes, lower, upper - lower)] = True
            hits = occupied.take(
                _hash_slots(self.passages.hashes, item_offsets[item_indices], sizes)
            )
            overlap = np.add.reduceat(
                hits, sizes_to_offsets(sizes)[:-1], dtype=np.int64
            )
            for i in np.flatnonzero(overlap / sizes >= min_share):
                yield *chunk[i][:2], passages.hashes[lower[i] : upper[i]]

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, estimated start word) for similar passage pairs.

        A dot product is at most the product of the norms, so pairs that cannot reach 1 are pruned.
        """
        batch_size = min(
            1 + _COSINES_PER_CHUNK // (1 + len(self.vectors)), _PASSAGES_AT_A_TIME
        )
        vectors = self.space.embed(passages)
        order, sq_norms = _sort_by_norm_desc(vectors)
        for offset in range(0, len(vectors), batch_size):
            batch = order[offset : offset + batch_size]
            n_eligible = np.count_nonzero(
                self.squares * sq_norms[offset] >= 1 - _ROUNDING_TOLERANCE
            )
            if not n_eligible:
                return
            hits = np.flatnonzero(vectors[batch] @ self.vectors[:n_eligible].T >= 1)
            doc_passages = batch[hits // n_eligible]
            item_passages = self.order[hits % n_eligible]
            starts = passages.starts[doc_passages] - self.passages.starts[item_passages]
            columns = (
                passages.owners[doc_passages],
                self.passages.owners[item_passages],
                starts,
            )
            yield from zip(*(values.tolist() for values in columns))

    def _confirm(
        self, words: list[int], answer: set[int], context: list[int]
    ) -> tuple | None:
        context_words = set(context)
        answer_share = len(answer & context_words) / len(answer)
        threshold = (
            self.rule.reworded
            if answer_share >= self.rule.answer
            else self.rule.verbatim
        )
        if sum(map(context_words.__contains__, words)) / len(words) < threshold:
            return None
        lcs_share = longest_common_subsequence(words, context) / len(words)
        return (lcs_share, answer_share) if lcs_share >= threshold else None

    def _answer(self, item_idx: int, answer: str | None) -> set[int]:
        if answer_words := set(Words([plain(answer)]).hashes().tolist()):
            return answer_words
        words = distinct(self.passages.words_of(item_idx))
        words_by_idf = words[
            np.argsort(-self.space.idf[hashes_to_term_ids(words)], kind="stable")
        ]
        return set(words_by_idf[: max(len(words) // 3, 3)].tolist())


def _hash_slots(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Map the words in each range to hash table indices, with ``_HASH_SLOTS`` slots per range."""
    offsets = sizes_to_offsets(sizes)
    words = hashes.take(
        np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    )
    return np.repeat(np.arange(len(sizes)) * _HASH_SLOTS, sizes) + (
        words.view(np.int64) & _HASH_SLOTS - 1
    )


def _sort_by_norm_desc(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector indices by descending norm, and the squared norms in that order."""
    sq_norms = squared_norms(vectors)[:, 0]
    order = np.argsort(-sq_norms)
    return order, sq_norms[order]


def longest_common_subsequence(left: Sequence, right: Sequence) -> int:
    """Return the LCS length using bit-parallel dynamic programming (Hyyrö, 2004)."""
    position_masks = defaultdict(int)
    for position, word in enumerate(left):
        position_masks[word] |= 1 << position
    row = full_mask = (1 << len(left)) - 1
    for word in right:
        if matched := row & position_masks.get(word, 0):
            row = (row + matched | row - matched) & full_mask
    return len(left) - row.bit_count()


def _find_block_leaks(docs: DataFrame, block: BenchmarkBlock) -> DataFrame:
    """Search the documents for the block's items, returning one row per document and ``leak``."""
    # Use cloudpickle: default broadcast pickling would require executors to import this package.
    broadcast_block = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(block))

    def detect_leaks(texts: pa.Array) -> pa.Array:
        local_block = cloudpickle.loads(broadcast_block.value)
        chunks = (
            normalize_texts(*chunk)
            for _, *chunk in iter_byte_chunks(texts, _BYTES_PER_CHUNK)
        )
        leaks = [
            doc_leaks for chunk in chunks for doc_leaks in local_block.leaks_in(chunk)
        ]
        return pa.array(leaks, pa.list_(pa.struct(_LEAK_FIELDS)))

    leaks_df = docs.select(
        *row_key(),
        make_arrow_udf(detect_leaks, _LEAKS_TYPE)(text_or_empty()).alias("leaks"),
    )
    try:
        return checkpoint(leaks_df.select(*ROW_KEY, explode("leaks").alias("leak")))
    finally:
        broadcast_block.destroy()
