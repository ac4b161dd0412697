"""Small test extracts covering the edge cases that the input tables may contain.

All payments and injected data quality errors are synthetic.
"""

import json
import math
import random
from itertools import zip_longest

import pyarrow as pa
import pyarrow.parquet as pq

from paysift.schema import FEATURES, RECORD_FIELDS
from tests.support import as_line, as_record, at, make_payment

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_SCORE_COLUMN_TYPES = {"transaction_id": _TEXT, "anomaly_score_raw": pa.float64()}
_NODE_COLUMN_TYPES = {
    "node_no": pa.int32(),
    "feature": _TEXT,
    "split_value": pa.float64(),
    "n_rows": pa.int32(),
}
_TABLE_COLUMN_TYPES = {
    "bronze_transactions": dict.fromkeys(RECORD_FIELDS, _TEXT)
    | {"ingested_at": _TIME, "source_file": _TEXT},
    "landing_lines": {"file_name": _TEXT, "line_no": pa.int64(), "raw_record": _TEXT},
    "stored_scores": _SCORE_COLUMN_TYPES,
    "score_revisions": _SCORE_COLUMN_TYPES | {"scored_at": _TIME},
    "review_outcomes": {
        "review_id": pa.int64(),
        "transaction_id": _TEXT,
        "reviewed_at": _TIME,
        "outcome": _TEXT,
    },
    "forest_trees": {
        "tree_id": pa.int64(),
        "nodes": pa.list_(pa.struct(_NODE_COLUMN_TYPES)),
    },
    "dashboard_selections": {
        "selection_id": pa.int64(),
        "countries": pa.list_(_TEXT),
        "transaction_types": pa.list_(_TEXT),
        "new_country_flag": pa.int32(),
        "customer_ids": pa.list_(_TEXT),
    },
}

_SECONDS_PER_DAY = 86_400
_INVALID_OVERRIDES = [
    {"transaction_id": None},
    {"customer_id": None},
    {"transaction_timestamp": None},
    {"transaction_timestamp": "2026-02-30"},
    {"amount_eur": None},
    {"amount_eur": "NaN"},
    {"amount_eur": "12,50"},
    {"amount_eur": "0"},
]
_DIRTY_OVERRIDES = [
    *_INVALID_OVERRIDES,
    {"transaction_timestamp": " 2026-07-01 00:00:00 "},
    {"transaction_timestamp": "2026-07-02"},
    {"transaction_timestamp": "2026-07-01T03:00:00+03:00"},
    {"transaction_timestamp": "1969-12-31T23:59:59.5Z"},
    {"amount_eur": " 1e2 "},
    {"country": " ee ", "currency": "\tusd"},
    {"generated_scenario": " normal"},
]
_FILE_NAMES = [
    "_early.json",
    ".hidden.json",
    "a b+c%20.json",
    "b.json.gz",
    "ü=[1]{x}.json",
]


def write_extracts(folder, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, types in _TABLE_COLUMN_TYPES.items():
        rows = [
            r if isinstance(r, dict) else dict(zip(types, r))
            for r in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(types)), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_payments(count, seed, prefix="t"):
    """Generate unordered silver rows whose ingestion time is independent of their event time."""
    rng = random.Random(seed)
    return [
        make_payment(
            f"{prefix}{i}",
            customer=rng.choices(["hot", "B", "b", " B", "", "Ä"], [10, 4, 2, 1, 1, 1])[
                0
            ],
            seconds=_SECONDS_PER_DAY
            * rng.choice([-31, -1, 0, 0, 0, 1, 2, 7, 8, 31, 95])
            + rng.choice(
                [
                    0,
                    0,
                    0.25,
                    0.75,
                    1,
                    300,
                    3600,
                    3601,
                    _SECONDS_PER_DAY - 1,
                    rng.randrange(_SECONDS_PER_DAY),
                ]
            ),
            amount=rng.choice([10, 10, 30, round(rng.lognormvariate(4, 2), 2) + 0.01]),
            country=rng.choices(
                ["EE", "FI", "NA", "SE", "", None], [12, 3, 1, 1, 1, 2]
            )[0],
            load=rng.choice(
                [
                    -90 * _SECONDS_PER_DAY,
                    0,
                    0.5,
                    40 * _SECONDS_PER_DAY,
                    rng.randrange(100 * _SECONDS_PER_DAY),
                ]
            ),
            currency=rng.choices(["EUR", "SEK", None], [8, 1, 1])[0],
            transaction_type=rng.choice(["CARD_PAYMENT", "BANK_TRANSFER", "", None]),
            generated_scenario=rng.choices(
                ["NORMAL", "HIGH_AMOUNT", "", None], [20, 2, 1, 1]
            )[0],
            source_file=rng.choice(["a.json", "b.json", "B.json"]),
        )
        for i in range(count)
    ]


def make_edge_case_tables():
    """Generate tables with skew, boundary timestamps, tied values and one heavily duplicated ID.

    A single hot customer accounts for half the rows.
    """
    rng = random.Random(0)
    history = make_edge_case_payments(400, seed=1)
    ids = [row["transaction_id"] for row in history] + ["unknown", "only invalid", "T1"]

    def sample_score():
        return rng.choice([0.4, 0.5, round(rng.random(), 2), rng.random()])

    non_finite_scores = [("t0", math.nan), ("t1", math.inf)]
    outcomes = ["CONFIRMED", " confirmed ", "DISMISSED", "Dismissed"]
    outcomes += ["PENDING", "\tCONFIRMED", None]
    return {
        "bronze_transactions": _make_bronze_records(history, rng),
        "landing_lines": _make_landing_lines(rng),
        "stored_scores": non_finite_scores
        + [(id_, sample_score()) for id_ in ids[10:]],
        "score_revisions": [("t20", math.nan, at(9))]
        + [
            (rng.choice(ids[:60]), sample_score(), at(rng.randrange(4)))
            for _ in range(120)
        ],
        "review_outcomes": [
            (review_id, rng.choice(ids), at(rng.randrange(3)), rng.choice(outcomes))
            for review_id in range(300)
        ],
        "forest_trees": [
            (7 * i - 50, _make_random_tree(rng, 1, 256)) for i in range(60)
        ],
        "dashboard_selections": [
            (1, None, [], None, None),
            (2, ["EE", "EE", None, "fi"], None, None, []),
            (3, ["EE", ""], ["CARD_PAYMENT", ""], 0, ["hot", " B", "hot"]),
            (4, None, None, 1, None),
            (5, [None], None, None, None),
            (6, None, ["BANK_TRANSFER", None], 0, None),
            (7, None, None, None, ["nobody"]),
        ],
    }


def make_tables_with_anomalies():
    """Generate three months of history and a fourth in landing files, with injected anomalies."""
    rng = random.Random(6)
    history = _make_payments_with_anomalies(rng, "h", days=range(92), count=1500)
    delivery = _make_payments_with_anomalies(rng, "n", days=range(85, 122), count=600)
    delivery.sort(key=lambda row: row["transaction_timestamp"])
    lines = [
        as_line(row, **overrides)
        for row, overrides in zip_longest(delivery, _INVALID_OVERRIDES, fillvalue={})
    ]
    lines += [*map(as_line, history[-5:]), "{", ""]
    bronze = [
        as_record(row, **overrides)
        for row, overrides in zip_longest(history, _INVALID_OVERRIDES, fillvalue={})
    ]
    return {
        "bronze_transactions": bronze + bronze[:40],
        "landing_lines": [
            (f"{n // 100}.json", n, line) for n, line in enumerate(lines)
        ],
    }


def _make_payments_with_anomalies(rng, prefix, days, count):
    rows = []
    while len(rows) < count:
        customer = rng.randrange(25)
        start = rng.choice(days) * _SECONDS_PER_DAY + rng.randrange(
            _SECONDS_PER_DAY // 2
        )
        scenarios = ["NORMAL", "HIGH_AMOUNT", "NEW_COUNTRY", "HIGH_VELOCITY", None]
        (scenario,) = rng.choices(scenarios, [960, 18, 18, 3, 1])
        for offset in range(6 if scenario == "HIGH_VELOCITY" else 1):
            amount = round(
                rng.lognormvariate(3, 0.4) * (20 if scenario == "HIGH_AMOUNT" else 1), 2
            )
            country = (
                f"X{len(rows)}"
                if scenario == "NEW_COUNTRY"
                else ["EE", "NA", None][customer % 3]
            )
            row = make_payment(
                f"{prefix}{len(rows)}", f"c{customer}", start + offset, amount, country
            )
            rows.append(
                row
                | {
                    "generated_scenario": scenario,
                    "ingested_at": at(-100 * _SECONDS_PER_DAY),
                }
            )
    return rows


def _make_bronze_records(history, rng):
    dirty = [
        as_record(row, **overrides)
        for row, overrides in zip(history, 2 * _DIRTY_OVERRIDES)
    ]
    clean = [as_record(row) for row in history[len(_DIRTY_OVERRIDES) :]]
    conflicting_duplicates = [
        as_record(row) for row in make_edge_case_payments(60, seed=2)[30:]
    ]
    hot_key_duplicates = [
        as_record(row, transaction_id="t77")
        for row in make_edge_case_payments(40, seed=3)
    ]
    invalid_only = as_record(make_payment("only invalid"), amount_eur="-1")
    records = [
        *dirty,
        *clean,
        *clean[:9],
        *conflicting_duplicates,
        *hot_key_duplicates,
        invalid_only,
    ]
    return rng.sample(records, len(records))


def _make_landing_lines(rng):
    new_rows = make_edge_case_payments(120, seed=4, prefix="n")
    redelivered_rows = make_edge_case_payments(50, seed=5)
    schema_drift_overrides = [
        {"fee": 1, "flag": True, "mixed": 1, "count": 3},
        {"fee": 0.5, "tags": [], "mixed": "x", "device": {"os": "y"}, "nothing": None},
        {"Country": "other case", "raw_record": "taken name", "a.b c": 'say "hi"'},
        {"transaction_id": 17, "amount_eur": 12.5},
    ]
    valid_line = as_line(make_payment("cut"))
    lines = [
        *(
            as_line(row, **overrides)
            for row, overrides in zip(
                new_rows, _DIRTY_OVERRIDES + schema_drift_overrides
            )
        ),
        *map(as_line, new_rows[len(_DIRTY_OVERRIDES) :] + redelivered_rows),
        *(
            valid_line[:40],
            valid_line + valid_line,
            f"[{valid_line}]",
            "null",
            "12",
            "",
            " \t",
            json.dumps({}),
        ),
    ]
    return [
        (rng.choice(_FILE_NAMES), line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]


def _make_random_tree(rng, node_no, n_rows):
    if n_rows == 1 or node_no >= 32:
        return [dict(zip(_NODE_COLUMN_TYPES, (node_no, None, None, n_rows)))]
    split = rng.choice([0.0, 1.0, 2.0, rng.uniform(0, 30)])
    n_right = rng.choice([1, n_rows // 2])
    return [
        dict(zip(_NODE_COLUMN_TYPES, (node_no, rng.choice(FEATURES), split, n_rows))),
        *_make_random_tree(rng, 2 * node_no, n_rows - n_right),
        *_make_random_tree(rng, 2 * node_no + 1, n_right),
    ]
