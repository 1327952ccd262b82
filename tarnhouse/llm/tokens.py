"""Vectorised tokenization of texts into words and punctuation runs, and token hashing."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_SPACE, _WORD, _PUNCTUATION = range(3)
_BYTE_KINDS = np.full(256, _WORD, np.uint8)
_BYTE_KINDS[: ord(" ") + 1] = _SPACE
_BYTE_KINDS[list(string.punctuation.encode())] = _PUNCTUATION

# 2^64 divided by the golden ratio: an odd multiplier that spreads bits evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """Parallel arrays with one entry per token, in input order."""

    text_index: np.ndarray
    hashes: np.ndarray
    first_bytes: np.ndarray
    last_bytes: np.ndarray


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the contiguous bytes of non-null texts, and the offsets of the text boundaries."""
    if texts.type != pa.large_binary():
        texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def tokenize(texts: pa.Array, keep_punctuation: bool) -> Tokens:
    """Tokenize non-null texts. A word is a run of bytes other than ASCII spaces, control characters and punctuation."""
    data, offsets = get_bytes_and_offsets(texts)
    kinds = _BYTE_KINDS[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_kinds = kinds[boundaries[:-1]]
    token_run_indices = np.flatnonzero(
        run_kinds != _SPACE if keep_punctuation else run_kinds == _WORD
    )

    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    encoded = runs.take(token_run_indices).dictionary_encode()
    unique_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
    )

    starts = boundaries[token_run_indices]
    ends = boundaries[token_run_indices + 1]
    text_index = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return Tokens(
        text_index, hashes[encoded.indices.to_numpy()], data[starts], data[ends - 1]
    )


def combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Combine integers element-wise into 64-bit hashes. Part order matters, and at least one part must be an array."""
    combined = np.ones(np.broadcast(*parts).shape, np.uint64)
    for part in parts:
        combined += np.asarray(part).astype(np.uint64, copy=False)
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined
