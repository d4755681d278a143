"""Vectorized tokenization of text batches, without creating a Python object per word.

Words repeat many times in a batch, so features that depend only on spelling are computed once per distinct word.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**21


class TokenizedTexts(NamedTuple):
    """The concatenated, dictionary-encoded tokens of a batch of texts."""

    # Vocabulary of distinct, non-empty words.
    spellings: pa.StringArray
    # Index into `spellings` for each token.
    ids: np.ndarray
    # Token offsets: text i spans ids[bounds[i]:bounds[i + 1]].
    bounds: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    @property
    def owners(self) -> np.ndarray:
        """The index of the text each token belongs to."""
        return np.repeat(np.arange(self.texts), np.diff(self.bounds))


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about `target_bytes` bytes to keep derived arrays small. Individual texts are never split."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    ):
        yield texts[start:end].cast(pa.string())


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    offsets = token_lists.offsets.to_numpy()
    bounds = offsets - np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def split_alphabetic_words(texts: pa.StringArray) -> TokenizedTexts:
    """Lowercase texts and split them on non-alphabetic ASCII characters."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    translation_table = bytes(
        byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
    )
    translated = pa.py_buffer(data.tobytes().translate(translation_table))
    return split_words(
        pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), translated)
    )


def utf8_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets: each string's start, then the last string's end."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each integer, using constants from the SplitMix64 generator."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(27))


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing the hashes of its (position, byte) pairs."""
    data, offsets = utf8_bytes(words)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.add.reduceat(splitmix64(positions * 256 + data + 1), offsets[:-1])


def trigram_buckets(
    words: pa.StringArray, num_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each byte into 2 ** `num_bits` buckets; return bucket ids and word offsets.

    Words are zero-padded at both ends, which distinguishes their first and last trigrams.
    """
    data, offsets = utf8_bytes(words)
    current_bytes = data.astype(np.uint32)
    prev_bytes = np.roll(current_bytes, 1)
    next_bytes = np.roll(current_bytes, -1)
    prev_bytes[offsets[:-1]] = next_bytes[offsets[1:] - 1] = 0
    return (
        (prev_bytes << 16 | current_bytes << 8 | next_bytes) * np.uint32(0x9E3779B1)
        >> (32 - num_bits)
    ).astype(np.intp), offsets


def lookup_hash_indices(known_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in the sorted `known_hashes`, or `len(known_hashes)` if it is not found."""
    indices = np.searchsorted(known_hashes, hashes)
    return (
        np.where(
            known_hashes.take(indices, mode="clip") == hashes,
            indices,
            len(known_hashes),
        )
        if len(known_hashes)
        else indices
    )
