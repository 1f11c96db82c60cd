"""Front coding and k-way merging of sorted string runs, using a longest-common-prefix (LCP) aware loser tree.

Based on Bingmann, Eberle and Sanders, "Engineering parallel string sorting" (2017). All strings have the same width.
"""

from array import array

import numpy as np

# Sentinel LCP length that makes an exhausted run lose every comparison.
_EXHAUSTED = -1


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to fixed-width strings that NumPy can sort and search."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length between each row of a byte matrix and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_code(rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Front-code the sorted runs delimited by ``bounds``, returning within-run LCP lengths and the suffix bytes."""
    lcps = common_prefix_lengths(rows)
    lcps[bounds[:-1]] = 0
    return lcps, rows[np.arange(rows.shape[1]) >= lcps[:, None]]


def merge_runs(
    bounds: np.ndarray, lcps: np.ndarray, suffixes: bytes, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the non-empty front-coded runs delimited by ``bounds``, returning the sort order and its LCP lengths.

    Each node stores the loser of its comparison and the loser's LCP with the winner. Along the path of the
    last emitted string, all LCPs are relative to that string. The longer LCP therefore wins without a byte
    comparison, and ties compare only the bytes after the prefix. Known prefixes are never read or decoded.
    """
    num_runs = len(bounds) - 1
    suffix_ends = np.cumsum(width - lcps.astype(np.int64)).tolist()
    next_lcps = np.roll(lcps.astype(np.int64), -1)
    next_lcps[bounds[1:] - 1] = _EXHAUSTED
    next_lcps = next_lcps.tolist()
    leaf_parents = np.repeat(
        (np.arange(num_runs) + num_runs) // 2, np.diff(bounds)
    ).tolist()
    from_bytes = int.from_bytes

    def compare(left_idx: int, right_idx: int, known_lcp: int) -> tuple[int, int, int]:
        """Return (winner, loser, LCP length) for two strings that share their first ``known_lcp`` bytes."""
        suffix_len = width - known_lcp
        left_end = suffix_ends[left_idx]
        right_end = suffix_ends[right_idx]
        left = from_bytes(suffixes[left_end - suffix_len : left_end], "big")
        right = from_bytes(suffixes[right_end - suffix_len : right_end], "big")
        lcp = width - ((left ^ right).bit_length() + 7) // 8
        return (
            (left_idx, right_idx, lcp) if left <= right else (right_idx, left_idx, lcp)
        )

    winners = [0] * num_runs + bounds[:-1].tolist()
    losers = [0] * num_runs
    loser_lcps = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node], loser_lcps[node] = compare(
            winners[2 * node], winners[2 * node + 1], 0
        )

    order, merged_lcps = array("q"), array("q")
    winner, winner_lcp = winners[1], 0
    while winner_lcp != _EXHAUSTED:
        order.append(winner)
        merged_lcps.append(winner_lcp)
        node = leaf_parents[winner]
        winner_lcp = next_lcps[winner]
        winner = winner + 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > winner_lcp:
                winner, losers[node] = losers[node], winner
                winner_lcp, loser_lcps[node] = loser_lcp, winner_lcp
            elif loser_lcp == winner_lcp and _EXHAUSTED < winner_lcp < width:
                winner, losers[node], loser_lcps[node] = compare(
                    winner, losers[node], winner_lcp
                )
            node >>= 1
    return np.frombuffer(order, np.int64), np.frombuffer(merged_lcps, np.int64)
