"""Executor-side isolation tree routines: grow a tree and compute path lengths for a batch of rows.

Trees follow Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). The root is node 1, node ``i`` has
the children ``2i`` and ``2i + 1``, and a value equal to the split goes left.

Scoring uses bitmasks instead of tree traversal. Each leaf is an axis-aligned box, so a per-feature
lookup table maps a value to a bitmask of matching leaves. ANDing a row's bitmasks leaves one bit
set per tree, similar to Lucchese et al., "QuickScorer" (SIGIR 2015).
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from paysift.workers import register_pickle_by_value

register_pickle_by_value(__name__)

NODE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "node_no": pa.int32(),
        "feature": pa.string(),
        "split_value": pa.float64(),
        "n_rows": pa.int32(),
    }
)

_EULER_GAMMA = 0.5772156649
# Sum path lengths in fixed point so that tied scores stay equal regardless of tree order.
_FIXED_POINT_SCALE = 2**40
_WORD_BITS = 64
_WORDS_PER_BLOCK = 64
_ROWS_PER_CHUNK = 1024


def expected_path_length(n_rows: int) -> float:
    """Return c(n), the average path length needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return float(n_rows == 2)
    return (
        round(
            (2 * (math.log(n_rows - 1) + _EULER_GAMMA) - 2 * (n_rows - 1) / n_rows)
            * _FIXED_POINT_SCALE
        )
        / _FIXED_POINT_SCALE
    )


def grow_tree(
    tree_id: int, sample: np.ndarray, features: Sequence[str], seed: int
) -> pa.Table:
    """Split the sample at random until rows are isolated, identical or at the depth limit."""
    rng = np.random.default_rng([seed % 2**64, tree_id])
    first_node_at_max_depth = 2 ** math.ceil(math.log2(max(len(sample), 2)))
    nodes, stack = [], [(1, sample)]
    while stack:
        node_no, rows = stack.pop()
        mins, maxs = rows.min(axis=0), rows.max(axis=0)
        splittable = np.flatnonzero(mins < maxs)
        if node_no >= first_node_at_max_depth or not splittable.size:
            nodes.append((tree_id, node_no, None, None, len(rows)))
            continue
        feature_idx = splittable[rng.integers(splittable.size)]
        fraction = rng.random()
        low, high = mins[feature_idx], maxs[feature_idx]
        split = min(
            max(low * (1 - fraction) + high * fraction, low), math.nextafter(high, low)
        )
        left_mask = rows[:, feature_idx] <= split
        nodes.append((tree_id, node_no, features[feature_idx], split, len(rows)))
        stack += [(2 * node_no, rows[left_mask]), (2 * node_no + 1, rows[~left_mask])]
    return pa.table(list(zip(*nodes)), schema=NODE_SCHEMA)


class _Leaf(NamedTuple):
    """A leaf's bounds and path length. A row matches if ``low < value <= high`` for every feature."""

    lows: list[float]
    highs: list[float]
    path_length: float


class _LeafBlock(NamedTuple):
    """A block of leaves sized for the CPU cache, packed 64 per word, each word from a single tree.

    For each feature, ``edges`` holds the bin edges and ``fits`` holds one leaf bitmask per bin.
    ``lengths`` has one row per word: its leaves' path lengths, plus a trailing 0 for no match.
    """

    edges: list[np.ndarray]
    fits: list[np.ndarray]
    lengths: np.ndarray


class LeafIndex(NamedTuple):
    """Bitmask index over a forest's leaves, used for scoring."""

    trees: int
    blocks: list[_LeafBlock]


def index_leaves(nodes: pa.Table, features: Sequence[str]) -> LeafIndex:
    """Build the leaf index, skipping trees without a root node."""
    trees = defaultdict(dict)
    for tree_id, node_no, *node in zip(
        *(nodes[name].to_pylist() for name in NODE_SCHEMA.names)
    ):
        trees[tree_id][node_no] = node
    rooted_trees = [tree for tree in trees.values() if 1 in tree]

    leaves, padding_leaf = [], _Leaf(
        [math.inf] * len(features), [math.inf] * len(features), 0.0
    )
    for tree in rooted_trees:
        leaves += _iter_leaves(tree, features)
        leaves += [padding_leaf] * (-len(leaves) % _WORD_BITS)
    blocks = [
        _index_block(batch) for batch in batched(leaves, _WORD_BITS * _WORDS_PER_BLOCK)
    ]
    return LeafIndex(len(rooted_trees), blocks)


def _iter_leaves(tree: dict, features: Sequence[str]) -> Iterator[_Leaf]:
    """Yield a tree's leaves. An unknown feature or a missing split or child also ends a path."""
    stack = [(1, [-math.inf] * len(features), [math.inf] * len(features))]
    while stack:
        node_no, lows, highs = stack.pop()
        resolved_node_no = node_no if node_no in tree else node_no // 2
        feature, split, n_rows = tree[resolved_node_no]
        if resolved_node_no != node_no or feature not in features or split is None:
            depth = resolved_node_no.bit_length() - 1
            yield _Leaf(lows, highs, depth + expected_path_length(n_rows or 1))
            continue
        feature_idx = features.index(feature)
        left_highs = highs.copy()
        right_lows = lows.copy()
        split = -math.inf if math.isnan(split) else split
        left_highs[feature_idx] = min(highs[feature_idx], split)
        right_lows[feature_idx] = max(lows[feature_idx], split)
        stack += [(2 * node_no, lows, left_highs), (2 * node_no + 1, right_lows, highs)]


def _index_block(leaves: Sequence[_Leaf]) -> _LeafBlock:
    all_lows, all_highs, path_lengths = map(np.array, zip(*leaves))
    scaled_lengths = (
        np.rint(path_lengths * _FIXED_POINT_SCALE)
        .astype(np.int64)
        .reshape(-1, _WORD_BITS)
    )
    block = _LeafBlock([], [], np.pad(scaled_lengths, [(0, 0), (0, 1)]))
    for lows, highs in zip(all_lows.T, all_highs.T):
        edges = np.unique(np.concatenate([lows, highs, [math.inf]]))
        # Toggle a leaf's bit on in the bin above its lower bound and off above its upper bound.
        leaf_idx = np.flatnonzero(lows < highs)
        leaf_bits = np.uint64(1) << (leaf_idx % _WORD_BITS).astype(np.uint64)
        toggles = np.zeros((len(edges) + 1, len(scaled_lengths)), np.uint64)
        for bound in (lows, highs):
            np.bitwise_xor.at(
                toggles,
                (edges.searchsorted(bound[leaf_idx]) + 1, leaf_idx // _WORD_BITS),
                leaf_bits,
            )
        block.edges.append(edges)
        block.fits.append(np.bitwise_xor.accumulate(toggles))
    return block


def mean_path_lengths(index: LeafIndex, columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's path length averaged over the trees. All input values must be finite."""
    totals = np.zeros(len(columns[0]), np.int64)
    for block in index.blocks:
        word_offsets = np.arange(0, block.lengths.size, _WORD_BITS + 1)
        for start in range(0, len(totals), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            leaf_mask = ~np.uint64(0)
            for edges, bin_masks, values in zip(block.edges, block.fits, columns):
                leaf_mask &= bin_masks.take(edges.searchsorted(values[chunk]), axis=0)
            # Count trailing zeros to locate the set bit; an empty mask selects the zero padding.
            leaf_idx = np.bitwise_count(leaf_mask - np.uint64(1))
            totals[chunk] += block.lengths.take(word_offsets + leaf_idx).sum(axis=1)
    return totals / (index.trees * _FIXED_POINT_SCALE)
