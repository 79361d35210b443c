"""Vectorized word shingling and SuperMinHash signatures (Ertl, arXiv:1706.05698) for batches of texts."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_start_mask,
    split_words,
)

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))

_FRACTION_BITS = 40
_EMPTY_SLOT = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """A batch of sets, stored as concatenated 64-bit elements (ascending within each set) and per-set sizes."""

    elements: np.ndarray
    sizes: np.ndarray


def build_shingle_sets(texts: pa.LargeStringArray, shingle_words: int) -> ShingleSets:
    """Hash each text's distinct word shingles after ASCII lowercasing. A text shorter than a shingle yields one."""
    codes, word_counts, vocabulary = split_words(pc.ascii_lower(texts))
    vocab_hashes = pd.util.hash_array(
        vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        categorize=False,
    )

    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    starts = counts_to_offsets(word_counts + shingle_words)
    word_hashes = np.zeros(starts[-1] + shingle_words, np.uint64)
    word_hashes[concat_ranges(starts[:-1], word_counts)] = vocab_hashes[codes]
    window_hashes = _combine_hashes(
        [word_hashes[offset : starts[-1] + offset] for offset in range(shingle_words)]
    )
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingles = window_hashes[concat_ranges(starts[:-1], shingle_counts)].view(np.int64)

    for text_shingles in np.split(shingles, counts_to_offsets(shingle_counts)[1:-1]):
        text_shingles.sort()
    text_ids = counts_to_segment_ids(shingle_counts)
    is_first = run_start_mask(shingles) | run_start_mask(text_ids)
    return ShingleSets(
        shingles[is_first], np.bincount(text_ids[is_first], minlength=len(texts))
    )


def compute_signatures(sets: ShingleSets, num_slots: int) -> np.ndarray:
    """Return one signature of ``num_slots`` values per set.

    The probability that two sets match in a slot equals their Jaccard similarity. Each element seeds a
    Fisher-Yates shuffle of the slots and generates the candidate ``rank + fraction`` for the slot drawn at each
    rank; each slot keeps its minimum. An element uses each rank only once, so the slots are negatively correlated
    and the estimate has lower variance than MinHash. Each rank is vectorized over all elements, and a set exits
    early once its slots are filled, because later ranks cannot produce smaller values.
    """
    signatures = np.full((len(sets.sizes), num_slots), _EMPTY_SLOT)
    states = sets.elements.view(np.uint64)
    set_ids = counts_to_segment_ids(sets.sizes)
    is_active = sets.sizes > 0
    permutations = row_offsets = None
    for rank in range(num_slots):
        states = states + np.uint64(_GOLDEN_GAMMA)
        random_bits = _mix_bits(states)
        swap_indexes = rank + (
            (random_bits >> _FRACTION_BITS) * (num_slots - rank) >> 64 - _FRACTION_BITS
        ).view(np.int64)
        slots = permutations[row_offsets + swap_indexes] if rank else swap_indexes
        np.minimum.at(
            signatures.ravel(),
            set_ids * num_slots + slots,
            random_bits & 2**_FRACTION_BITS - 1 | rank << _FRACTION_BITS,
        )

        is_active[is_active] = signatures[is_active].max(axis=1) == _EMPTY_SLOT
        active_indexes = np.flatnonzero(is_active[set_ids])
        if not len(active_indexes):
            break
        states = states[active_indexes]
        set_ids = set_ids[active_indexes]
        swap_indexes = swap_indexes[active_indexes]
        if rank:
            row_offsets = row_offsets[active_indexes]
        else:
            # Large sets fill every slot at the first rank, so only elements of small sets need a permutation.
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(states)
            )
            row_offsets = np.arange(len(states)) * num_slots
        permutations[row_offsets + swap_indexes] = permutations[row_offsets + rank]
    return signatures


def compute_band_keys(
    sets: ShingleSets, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return an LSH key per (set, band), hashing the band index and its ``rows_per_band`` signature slots."""
    signatures = compute_signatures(sets, num_bands * rows_per_band).reshape(
        -1, num_bands, rows_per_band
    )
    return _combine_hashes(
        [
            *_mix_bits(signatures).transpose(2, 0, 1),
            np.arange(num_bands, dtype=np.uint64),
        ]
    ).view(np.int64)


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    combined = parts[0].copy()
    for part in parts[1:]:
        combined *= np.uint64(_GOLDEN_GAMMA)
        combined += part
    return _mix_bits(combined)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _SPLITMIX_ROUNDS:
        values = (values ^ values >> shift) * np.uint64(multiplier)
    return values ^ values >> 31
