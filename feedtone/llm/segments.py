"""Executor-side logic for the Jaccard join: shingling, segmentation and exact verification.

Sets are grouped into size bands, each with twice the upper bound of the previous one. A pair is
matched in the band of its larger set, so a set near the top of its own (home) band is also
replicated to the next (guest) band. Each band partitions the shingle hash range into its own number
of segments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedtone.llm import words
from feedtone.llm.words import (
    slice_batches,
    counts_to_offsets,
    positions_in_runs,
    run_starts,
    mix64,
)

PROFILE_SCHEMA = (
    "n_shingles long, band int, cramped boolean, home_slack long, guest_slack long, "
    "anchors array<long>"
)
PACKED_SCHEMA = "bucket long, signatures binary, holders binary"
SHARED_COUNTS_SCHEMA = "key long, home_shared long, guest_shared long"
POSTING_SCHEMA = (
    "node long, rank long, guest boolean, spare long, segment long, units long, deleted boolean, "
    "signature long"
)
EDGE_SCHEMA = "a long, b long"
OVERLAP_SCHEMA = "a long, b long, n_common long, n_union long"

_FIRST_BAND = 4
# Segments per differing shingle that a band allows. The surplus lets a set skip frequent segments.
_SEGMENTS_PER_DIFFERENCE = 1.4
_N_ANCHORS = 4
_NO_HOLDER = 0


class Segments(NamedTuple):
    """The non-empty segments of a batch of shingle sets, each set assigned to one band."""

    # Per set.
    rows: np.ndarray
    band: np.ndarray
    n_segments: np.ndarray
    n_needed: np.ndarray
    n_filled: np.ndarray
    # Per non-empty segment: its index within the set, its size and the sum of its shingle hashes.
    number: np.ndarray
    size: np.ndarray
    total: np.ndarray
    # Per shingle, in segment order.
    shingles: np.ndarray

    def signatures(self) -> np.ndarray:
        return _signature(np.repeat(self.band, self.n_filled), self.number, self.total)

    def room(self) -> np.ndarray:
        """Return how many units each set can allocate without probing an empty subset."""
        return np.add.reduceat(
            np.minimum(self.size, 2), counts_to_offsets(self.n_filled)[:-1]
        )


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose ``width``-word shingle sets have Jaccard similarity >= ``percent``."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "width must be positive and percent lie between 50 and 100"
            )

    def profile(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's set size, band, leading segment signatures and per-band slack.

        A set whose shared segment count does not exceed its slack has no match in that band.
        A set is ``cramped`` if it needs empty-subset posting lists to allocate all its units.
        """
        shingles, sizes = self._sets(texts)
        columns = {"n_shingles": sizes, "band": _size_band(sizes).astype(np.int32)}
        columns["cramped"], row_chunks, anchors = np.zeros(len(sizes), bool), [], []
        for name, segments in zip(
            ("home_slack", "guest_slack"), self._segments(shingles, sizes)
        ):
            columns[name] = np.zeros(len(sizes), np.int64)
            columns[name][segments.rows] = segments.n_filled - segments.n_needed
            columns["cramped"][segments.rows] |= segments.room() < segments.n_needed
            is_anchor = positions_in_runs(segments.n_filled) < _N_ANCHORS
            row_chunks.append(np.repeat(segments.rows, segments.n_filled)[is_anchor])
            anchors.append(segments.signatures()[is_anchor])
        anchor_rows = np.concatenate(row_chunks)
        anchors_by_row = np.concatenate(anchors)[np.argsort(anchor_rows, kind="stable")]
        columns["anchors"] = words.to_list_array(
            anchors_by_row, np.bincount(anchor_rows, minlength=len(sizes))
        )
        return pa.record_batch(columns).to_struct_array()

    def packed_index(
        self, batches: Iterable[pa.RecordBatch], n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack segments into 12-byte postings, grouped by bucket. Each ``key`` must be even."""
        for batch in slice_batches(batches):
            keys, first_indices = np.unique(batch["key"].to_numpy(), return_index=True)
            band_segments = self._segments(
                *self._sets(batch["text"].take(first_indices))
            )
            posting_keys = [
                np.repeat(keys[segments.rows] + band_offset, segments.n_filled)
                for band_offset, segments in enumerate(band_segments)
            ]
            signatures = np.concatenate(
                [segments.signatures() for segments in band_segments]
            )
            yield _pack_postings(
                signatures, np.concatenate(posting_keys), n_buckets, detour=keys.sum()
            )

    def postings(
        self,
        batches: Iterable[pa.RecordBatch],
        deletions: bool = False,
        cramped_band: int = 0,
    ) -> Iterator[pa.RecordBatch]:
        """Emit a posting per segment and, with ``deletions``, per single-shingle deletion.

        Empty subsets have by far the longest posting lists. They are indexed only up to
        ``cramped_band``; above it, a segment's ``units`` are capped at its shingle count.
        """
        for batch in slice_batches(batches):
            for band_offset, segments in enumerate(
                self._segments(*self._sets(batch["text"]))
            ):
                include_empty = segments.band <= cramped_band
                spare_units = (
                    np.where(include_empty, 2 * segments.n_segments, segments.room())
                    - segments.n_needed
                )
                for set_ids, segment_ids, sizes, hash_sums, is_deletion in _subsets(
                    segments, deletions
                ):
                    columns = {
                        "node": batch["node"].take(segments.rows[set_ids]),
                        "rank": batch["rank"].take(segments.rows[set_ids]),
                        "guest": np.full(len(set_ids), bool(band_offset)),
                        "spare": spare_units[set_ids],
                        "segment": segment_ids,
                        "units": np.where(
                            include_empty[set_ids], 2, np.minimum(sizes, 2)
                        ),
                        "deleted": np.full(len(set_ids), is_deletion),
                        "signature": _signature(
                            segments.band[set_ids], segment_ids, hash_sums
                        ),
                    }
                    yield pa.record_batch(columns).filter(
                        include_empty[set_ids] | (sizes > is_deletion)
                    )

    def verify(self, items: pa.Table, candidates: np.ndarray) -> pa.Table:
        """Verify candidate pairs on exact shingles and return edges between their components.

        Pairs that are already connected, before or during this call, are skipped.
        """
        find_matches = self._comparer(items["text"])
        components = items["component"].to_numpy()
        merged = components.copy()
        for left in np.flatnonzero(candidates.any(axis=1)):
            right_rows = np.flatnonzero(candidates[left] & (merged != merged[left]))
            if len(right_rows):
                matches, _, _ = find_matches(left, right_rows)
                merged[np.isin(merged, merged[matches])] = merged[left]
        return pa.table(
            {"a": components[components != merged], "b": merged[components != merged]}
        )

    def overlaps(self, items: pa.Table, candidates: np.ndarray) -> pa.Table:
        """Verify all candidate pairs on exact shingles and return every matching pair."""
        find_matches = self._comparer(items["text"])
        nodes = items["node"].to_numpy()
        pairs = [np.zeros((4, 0), np.int64)]
        for left in np.flatnonzero(candidates.any(axis=1)):
            matches, n_common, n_union = find_matches(
                left, np.flatnonzero(candidates[left])
            )
            pairs.append(
                [np.full(len(matches), nodes[left]), nodes[matches], n_common, n_union]
            )
        return pa.table(list(np.hstack(pairs)), names=["a", "b", "n_common", "n_union"])

    def _comparer(self, texts: pa.Array) -> Callable[[int, np.ndarray], tuple]:
        """Build a function that returns a text's matches with intersection and union sizes."""
        shingle_ids: dict[tuple[bytes, ...], int] = {}
        sets = [
            np.array(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in self._shingles(text)
                ]
            )
            for text in words.to_utf8_bytes(texts)
        ]
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        in_left = np.zeros(len(shingle_ids), bool)

        def find_matches(
            left: int, right_rows: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            in_left[sets[left]] = True
            hits = in_left[np.concatenate([sets[right] for right in right_rows])]
            in_left[sets[left]] = False
            n_common = np.add.reduceat(
                hits, counts_to_offsets(sizes[right_rows])[:-1], dtype=np.int64
            )
            n_union = sizes[left] + sizes[right_rows] - n_common
            is_match = 100 * n_common >= self.percent * n_union
            return right_rows[is_match], n_common[is_match], n_union[is_match]

        return find_matches

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        tokens = text.lower().split()
        return set(
            zip(*(tokens[offset:] for offset in range(min(self.width, len(tokens)))))
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes, concatenated, and per-text counts."""
        hashes, n_words = words.hash_words(texts, words.NOT_WHITE_SPACE)
        # Zero-pad each text, which also completes the single shingle of a text with too few words.
        pad_offsets = np.repeat(np.arange(len(n_words)) * self.width, n_words)
        padded = np.zeros(len(hashes) + (len(n_words) + 1) * self.width, np.uint64)
        padded[np.arange(len(hashes)) + pad_offsets] = hashes
        window_hashes = np.zeros(len(padded) - self.width, np.uint64)
        for offset, factor in enumerate(
            mix64(np.arange(1, self.width + 1)) | np.uint64(1)
        ):
            window_hashes += padded[offset : offset + len(window_hashes)] * factor
        n_shingles = np.maximum(n_words - self.width + 1, np.minimum(n_words, 1))
        starts = np.repeat(counts_to_offsets(n_words + self.width)[:-1], n_shingles)
        rows, shingles, _ = words.count_term_frequencies(
            mix64(window_hashes[starts + positions_in_runs(n_shingles)]), n_shingles
        )
        return shingles, np.bincount(rows, minlength=len(n_words))

    def _segments(self, shingles: np.ndarray, sizes: np.ndarray) -> list[Segments]:
        """Partition sets into segments for their home band and, where needed, their guest band."""
        home_band = _size_band(sizes)
        max_match_size = sizes * 100 // self.percent
        band_segments = []
        for band, in_band in (
            (home_band, sizes > 0),
            (home_band + 1, max_match_size > 1 << home_band),
        ):
            rows = np.flatnonzero(in_band)
            size, band_limit = sizes[rows], 1 << band[rows]
            n_needed = (
                self._differences(size + np.minimum(max_match_size[rows], band_limit))
                + 1
            )
            n_segments = (
                _SEGMENTS_PER_DIFFERENCE * (self._differences(2 * band_limit) + 4)
            ).astype(int)
            band_shingles = shingles[np.repeat(in_band, sizes)]
            set_ids = np.repeat(np.arange(len(rows)), size)
            segment_ids = (band_shingles >> np.uint64(32)).view(np.int64) * np.repeat(
                n_segments, size
            ) >> 32
            starts = run_starts(set_ids, segment_ids)
            band_segments.append(
                Segments(
                    rows=rows,
                    band=band[rows],
                    n_segments=n_segments,
                    n_needed=n_needed,
                    n_filled=np.bincount(set_ids[starts], minlength=len(rows)),
                    number=segment_ids[starts],
                    size=np.diff(starts, append=len(band_shingles)),
                    total=np.add.reduceat(band_shingles, starts),
                    shingles=band_shingles,
                )
            )
        return band_segments

    def _differences(self, combined_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference of two matching sets."""
        return combined_sizes * (100 - self.percent) // (100 + self.percent)


def count_shared(bucket: pa.Table) -> pa.Table:
    """Count the segments each text shares with other texts in one bucket of the packed index."""
    signatures = np.frombuffer(b"".join(bucket["signatures"].to_pylist()), np.uint32)
    posting_keys = np.frombuffer(b"".join(bucket["holders"].to_pylist()), np.int64)
    order = np.argsort(signatures)
    signatures = signatures[order]
    posting_keys = posting_keys[order]
    starts = run_starts(signatures)
    has_multiple_keys = np.minimum.reduceat(
        posting_keys, starts
    ) != np.maximum.reduceat(posting_keys, starts)
    is_shared = np.repeat(has_multiple_keys, np.diff(starts, append=len(posting_keys)))
    posting_keys, counts = np.unique(posting_keys[is_shared], return_counts=True)
    band_offset = posting_keys & 1
    counts_by_band = {
        "home_shared": counts * (1 - band_offset),
        "guest_shared": counts * band_offset,
    }
    return pa.table({"key": posting_keys - band_offset, **counts_by_band})


def _pack_postings(
    signatures: np.ndarray, posting_keys: np.ndarray, n_buckets: int, detour: np.int64
) -> pa.RecordBatch:
    """Partition postings into buckets by signature, salting repeated signatures to avoid skew.

    Postings that share a signature within this slice are salted with ``detour`` and move to another
    bucket together, where they still count as shared. One sentinel posting (``_NO_HOLDER``) marks
    the signature as present in the original bucket.
    """
    order = np.argsort(signatures)
    signatures = signatures[order]
    posting_keys = posting_keys[order]
    starts = run_starts(signatures)
    n_postings = np.diff(starts, append=len(signatures))
    repeated_signatures = signatures[starts[n_postings > 1]]
    partition_keys = np.concatenate(
        [
            signatures + np.repeat(n_postings > 1, n_postings) * detour,
            repeated_signatures,
        ]
    )
    buckets = ((partition_keys >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])

    def pack_by_bucket(values: np.ndarray) -> pa.Array:
        offsets = np.append(starts, len(values)).astype(np.int32) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int64),
            "signatures": pack_by_bucket(
                np.concatenate([signatures, repeated_signatures]).astype(np.uint32)
            ),
            "holders": pack_by_bucket(
                np.concatenate(
                    [posting_keys, np.full(len(repeated_signatures), _NO_HOLDER)]
                )
            ),
        }
    )


def _subsets(segments: Segments, deletions: bool) -> Iterator[tuple]:
    """Yield subsets as (set ids, segment ids, segment sizes, hash sums, deletion flag)."""
    set_ids = np.repeat(np.arange(len(segments.rows)), segments.n_filled)
    full_segments = set_ids, segments.number, segments.size, segments.total
    yield *full_segments, False
    if deletions:
        is_empty = np.ones(segments.n_segments.sum(), bool)
        is_empty[counts_to_offsets(segments.n_segments)[set_ids] + segments.number] = (
            False
        )
        empty_segment_set_ids = np.repeat(
            np.arange(len(segments.rows)), segments.n_segments
        )[is_empty]
        zeros = np.zeros(len(empty_segment_set_ids), np.int64)
        yield empty_segment_set_ids, positions_in_runs(segments.n_segments)[
            is_empty
        ], zeros, zeros.view(np.uint64), False
        *segment_fields, hash_sums = (
            np.repeat(field, segments.size) for field in full_segments
        )
        yield *segment_fields, hash_sums - segments.shingles, True


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the home band for each set size. Band b holds sets of up to 2^b shingles."""
    return np.maximum(np.frexp(np.maximum(sizes - 1, 0))[1], _FIRST_BAND).astype(
        np.int64
    )


def _signature(
    band: np.ndarray, segment_id: np.ndarray, hash_sum: np.ndarray
) -> np.ndarray:
    return (mix64(segment_id << 6 | band) + hash_sum).view(np.int64)
