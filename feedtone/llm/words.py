"""Tokenize batches of text into 64-bit word hashes on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep slices small: intermediate arrays take several times a slice's size in memory.
SLICE_BYTES = 512 * 1024

# Lookup tables for ``bytes.translate`` that flag which bytes are part of a word.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Unicode blocks for punctuation, symbols and emoji.
_UNICODE_SYMBOL_PATTERN = (
    r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"
)
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Byte length of a UTF-8 character, indexed by its leading byte.
_UTF8_CHAR_LENGTHS = 1 + np.digitize(np.arange(256), [0xC0, 0xE0, 0xF0])


def slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` row ranges, each holding at most ``SLICE_BYTES`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES)
    return pairwise([*starts.tolist(), len(texts)])


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices based on the byte size of their ``text`` column."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run over which all key arrays are constant."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``range(n)`` for each ``n`` in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(counts_to_offsets(counts)[:-1], counts)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def hash_words(texts: pa.Array, alphabet: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words in order, and each text's word count."""
    data, starts, lengths, counts = _find_word_spans(texts, alphabet)
    return _hash_spans(data, starts, lengths), counts


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_words``, but hash case-folded alphanumeric tokens in any script."""
    return hash_words(_normalize_texts(texts), LETTERS_AND_DIGITS)


def hash_words_and_stems(
    texts: pa.Array, stem_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_normalized_words``, but emit two hashes per word: the full word and its stem.

    The stem is the first ``stem_length`` characters of the word.
    """
    data, starts, lengths, counts = _find_word_spans(
        _normalize_texts(texts), LETTERS_AND_DIGITS
    )
    byte_view = np.frombuffer(data, np.uint8)
    ends = starts
    for _ in range(stem_length):
        ends = np.minimum(ends + _UTF8_CHAR_LENGTHS[byte_view[ends]], starts + lengths)
    stem_hashes = ~_hash_spans(data, starts, ends - starts)
    return (
        np.column_stack([_hash_spans(data, starts, lengths), stem_hashes]).ravel(),
        counts,
    )


def count_term_frequencies(
    terms: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text index, term and frequency arrays, sorted by text index and term.

    ``counts`` gives the number of consecutive ``terms`` that belong to each text.
    """
    sorted_terms = terms.copy()
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        sorted_terms[start:end].sort()
    text_indices = np.repeat(np.arange(len(counts)), counts)
    starts = run_starts(text_indices, sorted_terms)
    return (
        text_indices[starts],
        sorted_terms[starts],
        np.diff(starts, append=len(sorted_terms)),
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    lowered = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return pc.replace_substring_regex(lowered, _UNICODE_SYMBOL_PATTERN, " ")


def _find_word_spans(
    texts: pa.Array, alphabet: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated texts, each word's offset and length, and each text's word count."""
    encoded = to_utf8_bytes(texts)
    joined = b" ".join([b"", *encoded, b" " * 8]).lower()
    in_word = np.frombuffer(joined.translate(alphabet), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = counts_to_offsets(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )
    return joined, starts, lengths, np.diff(np.searchsorted(starts, text_starts))


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte chunks. ``data`` needs 8 bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        content = uint64_view[offsets] & _PREFIX_MASKS[np.minimum(bytes_left, 8)]
        return mix64(mix64(content) + bytes_left.astype(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_tail_chunks)
    tail_offsets = 8 * (positions_in_runs(n_tail_chunks) + 1)
    tail_hashes = hash_chunks(
        starts[spans] + tail_offsets, lengths[spans] - tail_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, counts_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes
