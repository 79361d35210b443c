"""Batches of texts as NumPy arrays, for the operators that compute inside tasks."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """The words of several texts in a row: ``codes`` index ``vocabulary``, and ``counts`` has one entry per text."""

    codes: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a batch into runs of whole texts, with null as empty, whose working arrays stay small."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = counts_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = min(
            int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES)),
            start + SLICE_ROWS,
        )
        yield texts[start:end]
        start = end


def utf8_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the number of bytes in each."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(pieces.flatten()), 0)
    words = pieces.flatten().filter(is_word).dictionary_encode()
    counts = np.bincount(
        pieces.value_parent_indices().filter(is_word).to_numpy(), minlength=len(texts)
    )
    return TokenizedTexts(
        words.indices.to_numpy().astype(np.int64), counts, words.dictionary
    )


def hash_words(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in a row, and the number of words in each line. Single spaces part the words."""
    text = "\n".join([*lines, "\0" * 8]).encode()
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    sizes = np.diff(ends, prepend=-1) - 1
    # A word is read in pieces of eight bytes. Each is mixed with the number of bytes left, which tells its place.
    piece_counts = (np.maximum(sizes, 1) + 7) >> 3
    firsts = counts_to_offsets(piece_counts)
    left = np.repeat(sizes + 8 * firsts[:-1], piece_counts) - np.arange(
        0, 8 * firsts[-1], 8
    )
    pieces = np.ndarray(len(text) - 7, "<u8", text, strides=1)[
        np.repeat(ends, piece_counts) - left
    ]
    pieces &= _LOW_BYTES.take(left, mode="clip")
    hashes = np.add.reduceat(
        _mix_bits_in_place(_mix_bits_in_place(pieces) + left.view(np.uint64)),
        firsts[:-1],
    )
    return hashes, np.diff(np.flatnonzero(data[ends] == ord("\n")), prepend=-1)


def _mix_bits_in_place(values: np.ndarray) -> np.ndarray:
    """The last step of SplitMix64, in place: every bit of a value sways every bit of its result."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they lie in a row, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """For runs that lie in a row, the number of the run to which each element belongs."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from each ``starts[i]``, in a row."""
    return np.arange(counts.sum()) + np.repeat(
        starts - counts_to_offsets(counts)[:-1], counts
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
