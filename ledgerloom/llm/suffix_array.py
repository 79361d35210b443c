"""Suffix arrays and repeated substring detection over token streams."""

import numpy as np

from ledgerloom.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_start_mask,
)


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(tokens)
    suffix_array = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    positions = np.arange(size)
    keys = tokens
    prefix_length = 1
    while len(positions):
        sort_order = np.argsort(keys)
        suffix_array[positions] = suffixes = suffix_array[positions][sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        ranks[suffixes] = (
            np.maximum.accumulate(np.where(is_group_start, positions, 0)) + 1
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def compute_repeat_support(
    tokens: np.ndarray, stream_sizes: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Return, per token, the maximum number of streams sharing a substring of at least ``min_tokens`` that covers it.

    Args:
        tokens: the non-negative tokens of all streams, concatenated.
    """
    return _sliding_window_max(
        _compute_stream_frequencies(tokens, stream_sizes, min_tokens), min_tokens
    )


def compute_distinct_substring_hashes(
    token_hashes: np.ndarray, stream_sizes: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Return the same hashes as ``count_substrings`` without computing the counts."""
    hashes = np.sort(_hash_substrings(token_hashes, stream_sizes, min_tokens)[1])
    return hashes[run_start_mask(hashes)]


def count_substrings(
    tokens: np.ndarray,
    token_hashes: np.ndarray,
    stream_sizes: np.ndarray,
    min_tokens: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all distinct substrings of length ``min_tokens`` and how many streams contain each.

    Args:
        token_hashes: an unsigned 64-bit hash for each of ``tokens``. It must be stable across batches of streams
            so that their counts can be summed.
    """
    starts, hashes = _hash_substrings(token_hashes, stream_sizes, min_tokens)
    sort_order = np.argsort(hashes)
    distinct_indexes = sort_order[run_start_mask(hashes[sort_order])]
    return (
        hashes[distinct_indexes],
        _compute_stream_frequencies(tokens, stream_sizes, min_tokens)[
            starts[distinct_indexes]
        ],
    )


def compute_support_from_counts(
    counts: np.ndarray,
    token_hashes: np.ndarray,
    stream_sizes: np.ndarray,
    min_tokens: int,
) -> np.ndarray:
    """Like ``compute_repeat_support``, but use ``counts`` that include other streams, in ``count_substrings`` order."""
    starts, hashes = _hash_substrings(token_hashes, stream_sizes, min_tokens)
    frequencies = np.ones(len(token_hashes), np.int64)
    frequencies[starts] = counts[np.unique(hashes, return_inverse=True)[1]]
    return _sliding_window_max(frequencies, min_tokens)


def _hash_substrings(
    token_hashes: np.ndarray, stream_sizes: np.ndarray, min_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each substring of length ``min_tokens`` within a single stream."""
    starts = concat_ranges(
        counts_to_offsets(stream_sizes)[:-1],
        np.maximum(stream_sizes - min_tokens + 1, 0),
    )
    hashes = np.zeros(max(len(token_hashes) - min_tokens + 1, 0), np.uint64)
    for offset in range(min_tokens):
        hashes += token_hashes[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    return starts, hashes[starts]


def _compute_stream_frequencies(
    tokens: np.ndarray, stream_sizes: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Count the streams that contain the substring of length ``min_tokens`` starting at each token."""
    # Terminate each stream with a unique sentinel so that matches cannot cross stream boundaries.
    text = np.insert(tokens, np.cumsum(stream_sizes), -1 - np.arange(len(stream_sizes)))
    suffix_array = build_suffix_array(text)

    # Suffixes with a common prefix are adjacent, giving one interval per distinct substring of the minimum length.
    is_interval_start = np.zeros(len(text), bool)
    for offset in range(min_tokens):
        is_interval_start |= run_start_mask(
            text.take(suffix_array + offset, mode="clip")
        )
    interval_ids = np.cumsum(is_interval_start) - 1
    interval_stream_keys = np.sort(
        interval_ids * len(stream_sizes)
        + counts_to_segment_ids(stream_sizes + 1)[suffix_array]
    )
    frequencies = np.empty(len(text), np.int64)
    frequencies[suffix_array] = np.bincount(
        interval_stream_keys[run_start_mask(interval_stream_keys)] // len(stream_sizes)
    )[interval_ids]
    return frequencies[text >= 0]


def _sliding_window_max(values: np.ndarray, window_size: int) -> np.ndarray:
    maxima = values.copy()
    for offset in range(1, window_size):
        np.maximum(maxima[offset:], values[:-offset], out=maxima[offset:])
    return maxima
