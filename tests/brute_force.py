"""Brute-force reference implementations used to verify the Spark jobs."""

import json
import math
import random
import statistics
from fractions import Fraction

import numpy as np

from paysift.schema import FEATURES


def second(row):
    return math.floor(row["transaction_timestamp"].timestamp())


def place(row):
    return row["transaction_timestamp"], row["transaction_id"]


def get_preceding_rows(row, rows):
    return [
        r
        for r in rows
        if r["customer_id"] == row["customer_id"] and place(r) < place(row)
    ]


def get_rows_in_window(row, rows, window_seconds):
    customer_rows = [r for r in rows if r["customer_id"] == row["customer_id"]]
    return [r for r in customer_rows if 0 <= second(row) - second(r) <= window_seconds]


def features(row, rows):
    preceding = get_preceding_rows(row, rows)
    rows_24h = get_rows_in_window(row, rows, 86_400)
    amounts = [r["amount_eur"] for r in preceding]
    ratio = (
        row["amount_eur"] / statistics.median_low(amounts) if len(amounts) >= 3 else 1.0
    )
    is_new_country = bool(preceding) and row["country"] not in {
        r["country"] for r in preceding
    }
    return {
        "transaction_id": row["transaction_id"],
        "amount_deviation_ratio": ratio,
        "transaction_count_1h": len(get_rows_in_window(row, rows, 3600)),
        "transaction_count_24h": len(rows_24h),
        "is_new_country": int(is_new_country),
        "distinct_countries_24h": len({r["country"] for r in rows_24h} - {None}),
    }


def parse_json_object(line):
    """Parse the line into a dict, or return None unless it is exactly one strict JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def risk_scores(scores):
    values = np.array(scores)
    ranks = [
        (values < score).sum() + ((values == score).sum() + 1) / 2 for score in scores
    ]
    return [round(rank / len(scores) * 100 * 100) / 100 for rank in ranks]


def outlier_flags(scores, contamination):
    threshold_index = math.floor((1 - Fraction(str(contamination))) * (len(scores) - 1))
    threshold = sorted(scores)[threshold_index]
    return [int(score > threshold) for score in scores]


def roc_auc(scores, is_anomaly):
    scores = np.array(scores)
    is_anomaly = np.array(is_anomaly)
    margins = np.subtract.outer(scores[is_anomaly], scores[~is_anomaly])
    return float(np.mean((np.sign(margins) + 1) / 2))


def average_path_length(rows):
    if rows <= 2:
        return rows - 1
    return 2 * (math.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


def path_length(tree, row):
    """Return the row's path length. ``tree`` maps node numbers to (feature, split, row count)."""
    node_no, depth = 1, 0
    while True:
        feature, split, n_rows = tree[node_no]
        has_split = feature in row and split is not None
        child = 2 * node_no + (not row[feature] <= split) if has_split else None
        if child not in tree:
            return depth + average_path_length(n_rows or 1)
        node_no, depth = child, depth + 1


def compute_reference_scores(
    training_rows, rows, names=FEATURES, trees=300, max_samples=256
):
    """Score ``rows`` with an isolation forest independent of the library's code and RNG."""
    rng = random.Random(7)
    sample_size = min(max_samples, len(training_rows))
    training_points = [[row[name] for name in names] for row in training_rows]
    query_points = np.array([[row[name] for name in names] for row in rows])
    path_lengths = np.zeros(len(rows))

    def accumulate_path_lengths(sample, indices, depth):
        splittable_features = [
            i for i, values in enumerate(zip(*sample)) if min(values) < max(values)
        ]
        if not splittable_features or depth == math.ceil(math.log2(sample_size)):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        i = rng.choice(splittable_features)
        split = rng.uniform(min(p[i] for p in sample), max(p[i] for p in sample))
        left_mask = query_points[indices, i] <= split
        accumulate_path_lengths(
            [p for p in sample if p[i] <= split], indices[left_mask], depth + 1
        )
        accumulate_path_lengths(
            [p for p in sample if p[i] > split], indices[~left_mask], depth + 1
        )

    for _ in range(trees):
        accumulate_path_lengths(
            rng.sample(training_points, sample_size), np.arange(len(rows)), 0
        )
    return 2 ** (-path_lengths / trees / average_path_length(sample_size))
