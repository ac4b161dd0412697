"""Pool adjacent violators algorithm (PAVA) for isotonic regression, run within a single task."""

import numpy as np
import pyarrow as pa

from paysift.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def pool_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks of one ``part`` until their confirmation rates strictly increase.

    Each block holds its minimum ``score`` and its ``cases`` and ``confirmed`` counts. Rates are
    compared exactly by cross-multiplication, and each pass pools every non-increasing run.
    """
    blocks = blocks.sort_by("score")
    first_indices = np.arange(len(blocks))
    cases = blocks["cases"].to_numpy()
    confirmed = blocks["confirmed"].to_numpy()
    while not (
        is_increasing := confirmed[:-1] * cases[1:] < confirmed[1:] * cases[:-1]
    ).all():
        run_starts = np.flatnonzero(np.append(True, is_increasing))
        cases = np.add.reduceat(cases, run_starts)
        confirmed = np.add.reduceat(confirmed, run_starts)
        first_indices = first_indices[run_starts]
    pooled = {name: blocks[name].take(first_indices) for name in blocks.column_names}
    return pa.table(pooled | {"cases": cases, "confirmed": confirmed})
