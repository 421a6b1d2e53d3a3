"""Helpers for the Arrow batches of texts that tasks work on."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 4 * 1024**2

_LONG_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def spans(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of items. A run's sizes add up to less than ``limit`` plus its last item's."""
    run = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def byte_sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in pieces with about ``limit`` bytes of a column without nulls. Rows of like size come together."""
    for batch in batches:
        sizes = byte_sizes(batch[column])
        by_size = np.argsort(sizes, kind="stable")
        for span in spans(sizes[by_size], limit):
            yield batch.take(by_size[span])
    batch = None
    release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system. Workers outlive their tasks, and would keep it from the next stage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space in order, and for each the index of its text."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    owners = np.repeat(np.arange(len(texts)), pieces.value_lengths().to_numpy())
    is_word = byte_sizes(words) > 0
    return (
        (words, owners) if is_word.all() else (words.filter(is_word), owners[is_word])
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word. All words are hashed side by side, eight bytes at a time."""
    sizes = byte_sizes(words)
    starts = lengths_to_offsets(sizes)[:-1]
    content = pa.concat_arrays([words, pa.array([" " * 8], words.type)]).buffers()[2]
    eights = np.ndarray(sizes.sum() + 1, "<u8", content, strides=(1,))
    hashes = mix_splitmix64(
        eights[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.view(np.uint64)
    longer = np.flatnonzero(sizes > 8)
    for done in range(8, _LONG_WORD_BYTES, 8):
        left = sizes[longer] - done
        hashes[longer] = mix_splitmix64(
            hashes[longer]
            ^ (eights[starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
        )
        longer = longer[left > 8]
    hashes[longer] = [xxh3_64_intdigest(words[index].as_buffer()) for index in longer]
    return hashes


def mix_splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, one to one, by the finaliser of SplitMix64."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values


def distinct_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different words, told apart by their hashes, and for each of ``words`` its index among them."""
    codes, hashes = pd.factorize(hash_words(words), size_hint=len(words) // 4)
    examples = np.empty(len(hashes), np.intp)
    examples[codes] = np.arange(len(codes))
    return words.take(examples), codes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths)])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
