"""Positional population counts using carry-save adders (Klarqvist, Muła and Lemire, 2021), vectorized across groups."""

import numpy as np

from leadline.llm.batches import sizes_to_offsets

WORD_BITS = 32


def positional_popcounts(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the set bits at each bit position for each group of 32-bit ``words``.

    Groups are contiguous, have the given ``sizes`` and must be non-empty. A carry-save adder reduces three words of
    equal weight to a sum of the same weight and a carry of double the weight, across all bits in parallel. Each group
    is reduced to one word per weight, so only those few words need to be unpacked into bits.
    """
    counts = np.zeros((len(sizes), WORD_BITS), np.int64)
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    weight = 1
    while len(words):
        bit_plane, unique_group_ids, words, group_ids = _carry_save_add(
            words, group_ids
        )
        counts[unique_group_ids] += weight * (
            bit_plane[:, None].astype(np.int64) >> np.arange(WORD_BITS) & 1
        )
        weight *= 2
    return counts


def _carry_save_add(words: np.ndarray, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Reduce equal-weight words to one sum per group. Return the sums, their group IDs, the carries and their group IDs."""
    unique_group_ids, sizes = np.unique(group_ids, return_counts=True)
    carries = [words[:0]]
    carry_group_ids = [group_ids[:0]]
    while len(words) > len(unique_group_ids):
        adder_counts = -(-sizes // 3)
        inputs = np.zeros(3 * adder_counts.sum(), np.uint32)
        inputs[
            np.arange(len(words))
            + np.repeat(
                3 * sizes_to_offsets(adder_counts)[:-1] - sizes_to_offsets(sizes)[:-1],
                sizes,
            )
        ] = words
        first, second, third = inputs.reshape(-1, 3).T
        partial_sum = first ^ second
        words, sizes = partial_sum ^ third, adder_counts
        carry = first & second | partial_sum & third
        carries.append(carry[carry != 0])
        carry_group_ids.append(np.repeat(unique_group_ids, adder_counts)[carry != 0])
    carries = np.concatenate(carries)
    carry_group_ids = np.concatenate(carry_group_ids)
    order = np.argsort(carry_group_ids, kind="stable")
    return words, unique_group_ids, carries[order], carry_group_ids[order]
