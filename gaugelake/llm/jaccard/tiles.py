"""Process one tile: filter group pairs, expand them to candidate set pairs, and verify those."""

import numpy as np
import pandas as pd
import pyarrow as pa

from gaugelake.llm.common.ragged import Ragged
from gaugelake.llm.jaccard.shingles import Similarity

LINKS = "set_id long, links long, root long"

# Number of shingles per matrix product when computing intersection sizes.
_SHINGLE_BATCH_SIZE = 4096


def verify_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare the sets of the ``host`` block (left) with those flagged ``is_guest`` (right).

    Return one row per matched set. ``links`` is the number of documents it matches in this tile,
    and ``root`` is the lowest set id in its connected component within the tile.
    """
    members = tile.sort_by("set_id")
    ids, sizes, copies, groups, prefix_lengths = (
        members[name].to_numpy()
        for name in ("set_id", "size", "copies", "group", "prefix_length")
    )
    is_left = members["block"].to_numpy() == members["host"].to_numpy()
    left_idx = np.flatnonzero(is_left)
    right_idx = np.flatnonzero(members["is_guest"].to_numpy())
    sets = Ragged.from_arrow(members["ordered"].combine_chunks())
    prefixes = sets.where(sets.positions < prefix_lengths[sets.owners])

    left_reps, left_groups = _group_representatives(left_idx, groups)
    right_reps, right_groups = _group_representatives(right_idx, groups)
    left_sizes = sizes[left_reps, None]
    right_sizes = sizes[right_reps]
    group_pairs = similarity.holds(
        np.minimum(left_sizes, right_sizes), np.maximum(left_sizes, right_sizes)
    )
    group_pairs &= (
        _intersection_sizes(prefixes.take(left_reps), prefixes.take(right_reps)) > 0
    )

    candidates = group_pairs[left_groups][:, right_groups]
    # Within a block, count each pair once and exclude self-pairs.
    candidates &= ~is_left[right_idx] | (left_idx[:, None] < right_idx)
    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    left_idx = left_idx[rows]
    right_idx = right_idx[columns]
    candidates = candidates[rows][:, columns]

    overlaps = _intersection_sizes(sets.take(left_idx), sets.take(right_idx))
    is_similar = similarity.holds(
        overlaps, sizes[left_idx, None] + sizes[right_idx] - overlaps
    )
    rows, columns = np.nonzero(candidates & is_similar)
    src = np.concatenate([left_idx[rows], right_idx[columns]])
    dst = np.concatenate([right_idx[columns], left_idx[rows]])
    link_counts = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    roots = ids[_label_components(len(ids), src, dst)]
    is_linked = link_counts > 0
    return pa.table(
        {
            "set_id": ids[is_linked],
            "links": link_counts[is_linked],
            "root": roots[is_linked],
        }
    )


def _group_representatives(
    members: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative per group, and each member's index into those representatives."""
    _, first_indices, group_indices = np.unique(
        groups[members], return_index=True, return_inverse=True
    )
    return members[first_indices], group_indices


def _intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets in ``left`` and ``right``."""
    codes, distinct = pd.factorize(np.concatenate([left.values, right.values]))
    codes_by_side = np.split(codes, [len(left.values)])
    is_in_both = np.logical_and(
        *(np.bincount(side, minlength=len(distinct)) for side in codes_by_side)
    )
    columns = np.where(is_in_both, np.cumsum(is_in_both) - 1, -1)
    n_columns = is_in_both.sum()
    coords = [
        (len(sets), sets.owners, columns[side])
        for sets, side in zip((left, right), codes_by_side)
    ]
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, _SHINGLE_BATCH_SIZE):
        end = min(start + _SHINGLE_BATCH_SIZE, n_columns)
        left_matrix, right_matrix = (
            _incidence_matrix(*side, start, end) for side in coords
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _incidence_matrix(
    n_rows: int, rows: np.ndarray, columns: np.ndarray, start: int, end: int
) -> np.ndarray:
    matrix = np.zeros((n_rows, end - start), np.float32)
    in_range = (columns >= start) & (columns < end)
    matrix[rows[in_range], columns[in_range] - start] = 1
    return matrix


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its component. Expects edges in both directions."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, labels[src], labels[dst])
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
