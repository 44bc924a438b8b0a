"""Encode and decode text with SentencePiece BPE models.

This module performs the merges using a priority queue of adjacent symbol pairs ordered by score. The sentencepiece
library supplies the vocabulary and validates the ids of every distinct segment, batch by batch; a mismatch fails
the job. Models must use byte fallback and apply no normalisation except a leading space, as most decoder models do.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fleetlife.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    iter_text_blocks,
    utf8_buffers,
)
from fleetlife.llm.corpus import select_id_and_text
from fleetlife.llm.segment_cache import SegmentCache, broadcast_with_worker_cache

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


def encode_texts(
    docs: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, without BOS or EOS; null text yields no ids.

    With ``round_trip``, a ``decoded`` column is computed in the same pass. Other columns are dropped.
    """
    get_model = broadcast_with_worker_cache(
        docs.sparkSession, model_path, SentencePieceModel
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            encoded = pa.record_batch(
                {"doc_id": block["doc_id"], "ids": get_model().encode(block["text"])}
            )
            yield (
                encoded.append_column("decoded", get_model().decode(encoded["ids"]))
                if round_trip
                else encoded
            )

    return select_id_and_text(docs).mapInArrow(
        encode_batches, "doc_id long, ids array<int>" + ", decoded string" * round_trip
    )


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids`` (empty if null). An out-of-range id fails the job."""
    get_model = broadcast_with_worker_cache(
        encoded.sparkSession, model_path, SentencePieceModel
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_model().decode(batch["ids"])}
            )

    return encoded.selectExpr("bigint(doc_id) AS doc_id", "ids").mapInArrow(
        decode_batches, "doc_id long, text string"
    )


def merge_symbols(text: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE: start from single characters and repeatedly merge the adjacent pair with the lowest cost.

    Ties go to the leftmost pair. Heap entries invalidated by an earlier merge are skipped.
    """
    size, get_cost = len(text), costs.get
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (cost, pos, pos + 2)
        for pos in range(size - 1)
        if (cost := get_cost(text[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, stop = heappop(heap)
        right = ends[left]
        if left < right < stop and ends[right] == stop:
            ends[left], ends[right], prev_starts[stop] = stop, 0, left
            if left and (cost := get_cost(text[prev_starts[left] : stop])) is not None:
                heappush(heap, (cost, prev_starts[left], stop))
            if stop < size and (cost := get_cost(text[left : ends[stop]])) is not None:
                heappush(heap, (cost, left, ends[stop]))
    return [text[start:stop] for start, stop in enumerate(ends) if stop]


class SentencePieceModel:
    """A worker-side SentencePiece tokenizer that operates on Arrow arrays.

    No piece contains a line feed, or a space after a non-space character. Merges therefore never cross the start
    of a run of spaces or either side of a line feed, so segments between these boundaries are encoded independently.
    """

    def __init__(self, model_bytes: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=model_bytes)
        token_ids = range(processor.get_piece_size())
        pieces = [processor.id_to_piece(token_id) for token_id in token_ids]
        self._bytes = {
            token_id: int(pieces[token_id][1:-1], 16)
            for token_id in token_ids
            if processor.is_byte(token_id)
        }
        self._byte_ids = {byte: token_id for token_id, byte in self._bytes.items()}
        self._controls = [
            token_id for token_id in token_ids if processor.is_control(token_id)
        ]
        special_ids = {*self._bytes, *self._controls, processor.unk_id()}
        self._ids = {
            pieces[token_id].replace(SPACE, " "): token_id
            for token_id in token_ids
            if token_id not in special_ids
        }
        self._costs = {
            piece: -processor.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        self._cache = SegmentCache()

        probe = " Ａ  ﬁ\n\t "
        preserves_text = processor.normalize(probe) == f" {probe}".replace(" ", SPACE)
        if (
            len(self._bytes) < 256
            or not preserves_text
            or any(re.search("[^ ] |\n", piece) for piece in self._ids)
        ):
            raise ValueError(
                "the model must fall back to bytes, leave text unnormalised and not merge across words"
            )

        surfaces = {token_id: piece.encode() for piece, token_id in self._ids.items()}
        start_surfaces = {
            token_id: surface.removeprefix(b" ")
            for token_id, surface in surfaces.items()
        }
        special_surfaces = {
            token_id: bytes([byte]) for token_id, byte in self._bytes.items()
        }
        special_surfaces |= {
            token_id: processor.decode([token_id]).encode()
            for token_id in special_ids - set(special_surfaces)
        }
        # The first half maps each id to its bytes; the second half holds the variants used at the start of a text.
        self._surfaces = pa.array(
            [
                table[token_id]
                for table in (
                    surfaces | special_surfaces,
                    start_surfaces | special_surfaces,
                )
                for token_id in token_ids
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = utf8_buffers(pc.replace_substring(texts, SPACE, " "))
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + sizes_to_offsets(has_text)
        is_space = data == ord(" ")
        is_line_feed = data == ord("\n")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (is_space[1:] & ~is_space[:-1]) | is_line_feed[1:] | is_line_feed[:-1]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return self._cache.encode(
            segments, np.searchsorted(boundaries, offsets), self._encode_segments
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Control ids produce no output, and invalid UTF-8 bytes become U+FFFD."""
        vocab_size = len(self._surfaces) // 2
        flat_ids = ids.flatten().fill_null(-1).to_numpy().copy()
        if ((flat_ids < 0) | (flat_ids >= vocab_size)).any():
            raise ValueError(f"ids must be from 0 to {vocab_size - 1}")
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        non_control_idx = np.append(
            np.flatnonzero(~np.isin(flat_ids, self._controls)), len(flat_ids)
        )
        first_token_idx = non_control_idx[
            np.searchsorted(non_control_idx, offsets[:-1])
        ]
        flat_ids[first_token_idx[first_token_idx < offsets[1:]]] += vocab_size
        surfaces = to_list_array(offsets, self._surfaces.take(flat_ids))
        if len(non_control_idx) > len(flat_ids):
            with suppress(pa.ArrowInvalid):
                return pc.binary_join(surfaces, b"").cast(pa.string())
        return pa.array(map(_decode_surfaces, surfaces.to_pylist()), pa.string())

    def _encode_segments(self, segments: list[str]) -> list[list[int]]:
        encoded = []
        joined_ids = []
        get_id = self._ids.get
        for segment in segments:
            symbols = merge_symbols(segment, self._costs)
            ids = list(map(get_id, symbols))
            if None in ids:
                ids = [
                    token_id
                    for symbol in symbols
                    for token_id in self._ids_or_bytes(symbol)
                ]
            encoded.append(ids)
            joined_ids.append(self._byte_ids[ord("\n")])
            joined_ids += ids
        # Skip the library's first id, which is the dummy prefix space it adds to every text.
        if self._library.encode("\n" + "\n".join(segments))[1:] != joined_ids:
            raise ValueError(
                "the ids differ from those of the sentencepiece library; is this a BPE model?"
            )
        return encoded

    def _ids_or_bytes(self, symbol: str) -> list[int]:
        return (
            [self._ids[symbol]]
            if symbol in self._ids
            else [self._byte_ids[byte] for byte in symbol.encode()]
        )


def _decode_surfaces(surfaces: list[bytes]) -> str:
    """Concatenate and decode the surface forms, replacing each invalid UTF-8 byte with U+FFFD.

    A multi-byte character cannot span a control id, whose surface form is empty.
    """
    text = "".join(
        b"".join(run).decode(errors="surrogateescape")
        for _, run in groupby(surfaces, bool)
    )
    return re.sub("[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", text)
