"""Find remaining near-duplicate candidates in a text, based on which of its shingles occur in any earlier document.

A near-duplicate consists mostly of previously seen shingles. This rules out a common line within otherwise new
text without comparing it against any of the documents that contain it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlife.llm.arrays import (
    factorize_keys,
    to_list_array,
    run_starts,
    iter_text_blocks,
)
from fleetlife.llm.corpus import Corpus
from fleetlife.llm.packets import PACKET_SCHEMA, unpack_packets
from fleetlife.llm.words import compute_shingles
from fleetlife.workers import freeze_imports

_ANY_POSITION = (1 << 31) - 1


def find_seen_shingle_positions(
    corpus: Corpus, shingle_size: int, window_size: int, min_percent: int
) -> DataFrame:
    """Return the positions (``places``) of previously seen shingles in dense ranges, per ``doc_id``.

    A dense range spans at least ``window_size`` positions, of which at least ``min_percent`` percent were seen before.
    Within a shard, shingles are compared by 32 bits of their hash, so collisions can add positions but never drop them.
    """
    shards = corpus.shards()

    def route_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        for block in iter_text_blocks(batches):
            shingles, offsets = compute_shingles(block["text"], shingle_size)
            doc_ids = np.repeat(block["doc_id"].to_numpy(), np.diff(offsets))
            positions = np.arange(len(doc_ids)) - np.repeat(
                offsets[:-1], np.diff(offsets)
            )
            # Partition duplicates found within the block by document, so that a hot shingle cannot skew a shard.
            seen_in_block = _occurs_with_lower_id(shingles, doc_ids)
            keys = shingles.astype(np.uint32) * ~seen_in_block
            shard_ids = shards.of(np.where(seen_in_block, doc_ids, shingles)).astype(
                np.int32
            )
            key_halves = (keys >> 16).astype(np.uint16), keys.astype(np.uint16)
            yield shards.scatter(
                shard_ids,
                [seen_in_block, *key_halves, doc_ids, positions.astype(np.int32)],
            )

    def filter_seen(packets: pa.Table) -> pa.Table:
        seen_in_block, high_bits, low_bits, doc_ids, positions = unpack_packets(packets)
        needs_lookup = seen_in_block == 0
        is_seen = seen_in_block == 1
        is_seen[needs_lookup] = _occurs_with_lower_id(
            (high_bits << 16 | low_bits)[needs_lookup], doc_ids[needs_lookup]
        )
        return pa.table(
            shards.scatter(
                shards.of(doc_ids[is_seen]), [doc_ids[is_seen], positions[is_seen]]
            )
        )

    def filter_dense(packets: pa.Table) -> pa.Table:
        doc_ids, positions = unpack_packets(packets)
        order = np.argsort(factorize_keys(doc_ids)[0] << 32 | positions)
        dense_idx = order[
            _in_dense_range(doc_ids[order], positions[order], window_size, min_percent)
        ]
        starts = run_starts(doc_ids[dense_idx])
        positions_by_doc = to_list_array(
            np.append(starts, len(dense_idx)), positions[dense_idx].astype(np.int32)
        )
        return pa.table(
            {"doc_id": doc_ids[dense_idx][starts], "places": positions_by_doc}
        )

    seen_packets = shards.deliver(
        corpus.texts.mapInArrow(route_shingles, PACKET_SCHEMA)
    ).applyInArrow(filter_seen, PACKET_SCHEMA)
    return shards.deliver(seen_packets).applyInArrow(
        filter_dense, "doc_id long, places array<int>"
    )


def find_residual_docs(
    docs: DataFrame, shingle_size: int, window_size: int, min_percent: int
) -> DataFrame:
    """Return the documents that may contain duplicates beyond those already found.

    ``docs`` holds the positions of previously seen shingles (``places``) and the word ``spans`` found so far.
    Any duplicate that adds to the spans shares with its source the shingle at the ``place`` of one of the ``anchors``,
    plus others below that anchor's ``before`` limit. One of its passages begins within the ``starts`` ranges.
    """
    # However a duplicate's new shingles are distributed, one of its passages has at least this many seen shingles.
    min_seen = window_size * min_percent // (200 - min_percent)
    struct_fields = {"anchors": ("place", "before"), "starts": ("start", "stop")}
    columns = {
        name: pa.list_(pa.struct(dict.fromkeys(fields, pa.int32())))
        for name, fields in struct_fields.items()
    }
    schema = pa.schema({"doc_id": pa.int64()} | columns)

    def find_candidates(batch: pa.RecordBatch) -> Iterator[dict]:
        for row, doc_positions in zip(
            batch.drop_columns("places").to_pylist(), batch["places"]
        ):
            positions, spans = doc_positions.values.to_numpy(), row["spans"] or []
            is_uncovered = np.ones(positions[-1] + 1, bool)
            for span in spans:
                is_uncovered[span["start"] : span["stop"] - shingle_size + 1] = False
            anchors = [
                (position, _ANY_POSITION)
                for position in _select_anchor_positions(
                    positions, is_uncovered, window_size
                )
            ]
            # New words between two spans are also removed if a single source matches both sides of the gap.
            for prev_span, next_span in zip(spans, spans[1:]):
                if (
                    next_span["start"] - prev_span["stop"] + shingle_size - 1
                    < window_size
                ):
                    anchors.append((next_span["start"], prev_span["stop"]))
            if anchors:
                starts = np.arange(len(is_uncovered))
                is_dense = (
                    positions.searchsorted(starts + window_size)
                    - positions.searchsorted(starts)
                    >= min_seen
                )
                edges = np.flatnonzero(
                    np.diff(is_dense, prepend=False, append=False)
                ).tolist()
                yield {
                    "doc_id": row["doc_id"],
                    "anchors": anchors,
                    "starts": list(zip(edges[::2], edges[1::2])),
                }

    return docs.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pylist(list(find_candidates(batch)), schema)
            for batch in batches
        ),
        "doc_id long, anchors array<struct<place: int, before: int>>, starts array<struct<start: int, stop: int>>",
    )


def _select_anchor_positions(
    positions: np.ndarray, is_uncovered: np.ndarray, window_size: int
) -> Iterator[int]:
    """Yield anchors from ``positions`` such that every duplicate with an uncovered shared shingle contains one."""
    for segment in np.split(
        positions, np.flatnonzero(np.diff(positions) > window_size) + 1
    ):
        if is_uncovered[segment].all():
            # A duplicate spans at least ``window_size`` positions, so the densest shorter range needs no anchor.
            stops = segment.searchsorted(segment + window_size - 1)
            densest = np.argmax(stops - np.arange(len(segment)))
            yield from np.delete(segment, slice(densest, stops[densest])).tolist()
        else:
            yield from segment[is_uncovered[segment]].tolist()


def _occurs_with_lower_id(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag rows whose key also occurs with a lower id. With keys wider than 32 bits, a duplicate is rarely missed."""
    index_bits = len(keys).bit_length()
    indexed_keys = keys << index_bits | np.arange(len(keys))
    indexed_keys.sort()
    matches_next = (indexed_keys[1:] ^ indexed_keys[:-1]) >> index_bits == 0
    row_idx = (
        indexed_keys[
            np.flatnonzero(
                np.append(matches_next, False) | np.append(False, matches_next)
            )
        ]
        & (1 << index_bits) - 1
    )
    starts = run_starts(keys[row_idx])
    candidate_ids = doc_ids[row_idx]
    has_lower_id = np.zeros(len(keys), bool)
    has_lower_id[row_idx] = (
        np.minimum.reduceat(candidate_ids, starts).repeat(
            np.diff(starts, append=len(row_idx))
        )
        < candidate_ids
    )
    return has_lower_id


def _in_dense_range(
    doc_ids: np.ndarray, positions: np.ndarray, window_size: int, min_percent: int
) -> np.ndarray:
    """Flag the sorted positions in ranges at least ``window_size`` long with at least ``min_percent`` density."""
    row_idx = np.arange(len(doc_ids))
    segment_ids = np.cumsum(
        (np.diff(doc_ids, prepend=doc_ids[0]) != 0)
        | (np.diff(positions, prepend=0) > window_size)
    )
    # A range is dense enough if this score does not drop across it. The segment penalty keeps ranges within a segment.
    score = (
        100 * row_idx
        - min_percent * positions
        - segment_ids * 100 * (len(row_idx) + positions.max() + 2)
    )
    suffix_max = np.maximum.accumulate(score[::-1])[::-1]
    end_idx = np.searchsorted(-suffix_max, 100 - min_percent - score, "right") - 1
    return (
        np.maximum.accumulate(
            np.where(positions[end_idx] - positions + 1 >= window_size, end_idx, -1)
        )
        >= row_idx
    )
