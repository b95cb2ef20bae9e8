"""Find repeated substrings by building a depth-limited suffix tree top-down over an in-memory group of suffixes."""

import numpy as np

from starforge.llm.arrays import read_prefix_uint64, offsets_to_row_indices, run_offsets

# Edge labels are read seven bytes at a time. The eighth byte stores the label length, or 8 if more bytes follow.
_STEP_BYTES = 7
_LENGTH_SHIFT = np.uint64(8 * _STEP_BYTES)


def find_nodes_at_depth(
    data: np.ndarray, starts: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Return the internal node each suffix of `data` reaches after `depths` bytes, or -1 if it is already a leaf.

    Suffixes under the same node are occurrences of one repeated substring of that length, and the node id is the
    index of one of them. The tree is built level by level: suffixes are sorted only within branching nodes and are
    pruned once they become leaves. `data` must extend eight bytes beyond every suffix's depth.
    """
    node_ids = np.full(len(starts), -1)
    suffix = np.arange(len(starts))
    node = np.zeros(len(starts), np.int64)
    depth = 0
    while len(suffix):
        remaining = np.minimum(depths[suffix] - depth, _STEP_BYTES + 1)
        label = read_prefix_uint64(
            data, starts[suffix] + depth, np.minimum(remaining, _STEP_BYTES)
        )
        label |= remaining.astype(np.uint64) << _LENGTH_SHIFT

        is_branching = np.zeros(node[-1] + 1, bool)
        is_branching[node[1:][(label[1:] != label[:-1]) & (node[1:] == node[:-1])]] = (
            True
        )
        branching_idx = np.flatnonzero(is_branching[node])
        order = branching_idx[np.lexsort((label[branching_idx], node[branching_idx]))]
        suffix[branching_idx], label[branching_idx] = suffix[order], label[order]

        child_offsets = run_offsets(node, label)
        node = offsets_to_row_indices(child_offsets)
        is_internal = (np.diff(child_offsets) > 1)[node]
        at_depth = label >> _LENGTH_SHIFT <= _STEP_BYTES
        done_idx = np.flatnonzero(is_internal & at_depth)
        node_ids[suffix[done_idx]] = suffix[child_offsets[node[done_idx]]]
        active_idx = np.flatnonzero(is_internal & ~at_depth)
        suffix = suffix[active_idx]
        node = node[active_idx]
        depth = depth + _STEP_BYTES
    return node_ids


def flag_later_occurrences(
    data: np.ndarray, starts: np.ndarray, depths: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return a mask of suffixes whose first `depths` bytes duplicate an earlier suffix, ordered by `sort_keys`."""
    node_ids = find_nodes_at_depth(data, starts, depths)
    first_idx = np.flatnonzero(node_ids >= 0)
    for column in sort_keys:
        min_per_node = np.full(len(node_ids), np.iinfo(np.int64).max)
        np.minimum.at(
            min_per_node, node_ids[first_idx], column[first_idx].astype(np.int64)
        )
        first_idx = first_idx[column[first_idx] == min_per_node[node_ids[first_idx]]]
    is_duplicate = node_ids >= 0
    is_duplicate[first_idx] = False
    return is_duplicate
