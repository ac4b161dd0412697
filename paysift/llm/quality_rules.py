"""Filter out documents whose text statistics are outliers for their language and source.

Uses only native DataFrame expressions, so no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from paysift.llm.corpus import join_lookup, let, row_key, text_or_empty
from paysift.llm.numerics import chi_square_quantile
from paysift.llm.robust_covariance import fit_robust_covariance, squared_distance
from paysift.sources.scratch import checkpoint

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"

# Maps each feature expression to its minimum scale; smaller differences are treated as noise.
# The arcsine square root transform stabilises the variance of proportions.
_FEATURE_SCALE_FLOORS = {
    "ln(word_chars / n_words)": 0.10,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_non_letters / word_chars))": 0.09,
    "asin(sqrt(n_dup_lines / n_lines))": 0.20,
    "asin(sqrt(n_repeat_words / n_words))": 0.20,
}


def evaluate_quality(
    docs: DataFrame, confidence: float = 0.9999, min_group_rows: int = 100
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``distance`` and ``kept`` per input row.

    A text fails the base rules if it has fewer than 20 words (including null and empty texts) or
    over 30% of its words are in repeated 8-word windows. Other texts are kept unless their
    Mahalanobis ``distance`` from the robust estimate for their ``lang`` and ``source`` exceeds the
    chi-square threshold at ``confidence``. A null language or source counts as a distinct value.

    Duplicate texts and rows count once per estimate. Groups with fewer than ``min_group_rows``
    distinct texts fall back to the language estimate, then to the corpus estimate. If the corpus
    is also too small, the distance is null and only the base rules apply.

    Texts are never truncated. Empty input returns no rows, and extra columns are ignored.
    """
    return _apply_quality_rules(docs, confidence, min_group_rows).drop(
        "row_id", "row_tag", "scopes"
    )


def keep_good_documents(
    docs: DataFrame, confidence: float = 0.9999, min_group_rows: int = 100
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with a ``kept`` column added."""
    rejected_df = _apply_quality_rules(docs, confidence, min_group_rows).filter(
        ~col("kept")
    )
    rejected_df = rejected_df.select(
        "row_id", "row_tag", xxhash64("scopes").alias("group"), "kept"
    )
    flagged_df = join_lookup(
        docs, rejected_df.distinct(), [*row_key(), xxhash64(_scopes())]
    )
    return flagged_df.filter(col("kept").isNull()).withColumn("kept", lit(True))


def _apply_quality_rules(
    docs: DataFrame, confidence: float, min_group_rows: int
) -> DataFrame:
    words = regexp_extract_all(text_or_empty(), lit(_WORD), lit(0))
    counts = inline(transform(array(words), _counts))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    stats_df = checkpoint(
        docs.select("doc_id", *row_key(), _scopes().alias("scopes"), counts).withColumn(
            "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
        )
    )
    feature_vector = when(~col("base_failed"), array(*map(expr, _FEATURE_SCALE_FLOORS)))
    features_df = stats_df.withColumn("point", feature_vector)

    points = checkpoint(
        features_df.filter(~col("base_failed")).select("scopes", "point").distinct()
    )
    points = points.select(explode("scopes").alias("scope"), "point")
    estimates = fit_robust_covariance(
        points, list(_FEATURE_SCALE_FLOORS.values()), min_group_rows
    )

    features_df = features_df.withColumn("distance", lit(None).cast("double"))
    distance = coalesce("distance", sqrt(squared_distance(len(_FEATURE_SCALE_FLOORS))))
    for level in range(3):
        features_df = features_df.withColumn("scope", col("scopes")[level]).join(
            estimates, "scope", "left"
        )
        features_df = features_df.withColumn("distance", distance).drop(
            *estimates.columns
        )

    max_distance = chi_square_quantile(confidence, len(_FEATURE_SCALE_FLOORS)) ** 0.5
    is_inlier = coalesce(col("distance") <= max_distance, lit(True))
    return features_df.drop("point").withColumn("kept", ~col("base_failed") & is_inlier)


def _scopes() -> Column:
    """Return the grouping keys, most specific first: language and source, language, corpus."""
    lang = col("lang").cast("string")
    source = col("source").cast("string")
    return array(to_json(array(lang, source)), to_json(array(lang)), lit("[]"))


def _counts(words: Column) -> Column:
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
    }
    return struct(*(value.cast("long").alias(name) for name, value in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once, compared by 64-bit hash."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_hash = get(sorted_windows, i - 1)["hash"]
            next_hash = get(sorted_windows, i + 1)["hash"]
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(windows), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_repeated).otherwise(
            0
        )

    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return when(size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)).otherwise(
        0
    )
