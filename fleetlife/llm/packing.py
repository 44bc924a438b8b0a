"""Pack tokenised documents into few training sequences, splitting only documents that exceed the capacity.

Pieces are hash-partitioned into partitions of bounded size. Each partition is packed with best-fit decreasing
and checked against a lower bound on its sequence count. Partitions above their bound are paired, and the pieces
in their partially filled sequences are repacked together. Packing uses only lengths; token ids are not shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetlife.llm.arrays import ranges, iter_text_blocks
from fleetlife.llm.bins import best_fit_decreasing, lower_bound
from fleetlife.llm.corpus import Corpus, Scratch, hint_shuffle_hash
from fleetlife.llm.segment_cache import broadcast_with_worker_cache
from fleetlife.llm.word_encoder import WordEncoder
from fleetlife.sources.workspace import Workspace, materialise

SEQUENCE_TOKENS = 4096
END_ID = 1

_PIECE_KEY = ["doc_id", "piece"]
_PLACEMENT_SCHEMA = "doc_id long, piece int, length long, part long, bin long, offset long, n_sequences long, lower_bound long"

# Partitions are paired within random groups of about this size, reassigned each round.
_PAIRING_GROUP_SIZE = 256


@dataclass(frozen=True)
class PackingResult:
    """The ``pieces`` from ``token_pieces``, their ``placements``, and one ``certificates`` row per partition.

    A partition is optimally packed if its ``n_sequences`` equals its ``lower_bound``.
    """

    pieces: DataFrame
    placements: DataFrame
    certificates: DataFrame

    def placed_pieces(self) -> DataFrame:
        """Return the pieces joined with their ``sequence_id`` and ``offset``."""
        return self.pieces.join(hint_shuffle_hash(self.placements), _PIECE_KEY)

    def sequences(self) -> DataFrame:
        """Return one row per sequence with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
        parts = expr(
            "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
        )
        ids_expr = "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids"
        grouped = self.placed_pieces().groupBy("sequence_id").agg(parts)
        return grouped.selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            ids_expr,
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    output: str | None = None,
) -> PackingResult:
    """Write the documents' ``token_pieces`` under ``output`` and pack them into sequences of ``capacity`` tokens."""
    pieces = Workspace(docs.sparkSession, output).write(
        token_pieces(docs, tokenizer_path, capacity, end_id), "pieces"
    )
    return PackingResult(pieces, *place_pieces(pieces, capacity))


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    Columns: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).
    Null or empty text yields only the end id. Rows with a null ``doc_id`` are dropped, the rest are deduplicated
    by ``doc_id``, and other columns are ignored.
    """
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, tokenizer_path, WordEncoder
    )

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            encoded = get_encoder().encode(block["text"].fill_null(""))
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                "<u4"
            )
            n_pieces = np.diff(offsets) // capacity + 1
            row_idx = np.repeat(np.arange(len(block)), n_pieces)
            piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
            boundaries = np.append(
                offsets[row_idx] + row_idx + piece_idx * capacity, len(ids)
            )
            buffers = [
                None,
                pa.py_buffer((boundaries * ids.itemsize).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(boundaries),
                    "ids": pa.Array.from_buffers(pa.binary(), len(row_idx), buffers),
                }
            )

    return Corpus.of(docs).texts.mapInArrow(
        tokenise_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def place_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = 20_000,
    rounds: int = 3,
) -> tuple[DataFrame, DataFrame]:
    """Pack pieces into sequences by ``length`` and return the placements and per-partition certificates.

    Placement columns: ``doc_id``, ``piece``, ``sequence_id`` and ``offset``.
    Repacking runs for at most ``rounds`` rounds and never increases the sequence count. The result is deterministic
    regardless of row order or cluster configuration. ``pieces`` is read twice, so it should be materialised.
    """

    def pack_partition(partition: pd.DataFrame) -> pd.DataFrame:
        return _finalise_partition(_assign_bins(partition, capacity), capacity)

    def repack_pair(pair: pd.DataFrame) -> pd.DataFrame:
        return _repack_partition_pair(pair.drop(columns=["circle", "pair"]), capacity)

    n_partitions = max(1, math.ceil(pieces.count() / partition_pieces))
    partitioned = pieces.selectExpr(
        *_PIECE_KEY, "length", f"pmod(xxhash64(doc_id, piece), {n_partitions}) AS part"
    )
    with Scratch(pieces.sparkSession) as scratch:
        placements = scratch.store(
            partitioned.groupBy("part").applyInPandas(pack_partition, _PLACEMENT_SCHEMA)
        )
        for round_idx in range(rounds):
            above_bound = _extract_certificates(placements).where(
                "n_sequences > lower_bound"
            )
            if (n_above_bound := above_bound.count()) < 2:
                break
            pairs = _pair_partitions(
                above_bound, math.ceil(n_above_bound / _PAIRING_GROUP_SIZE), round_idx
            )
            repacked = (
                placements.join(pairs, "part")
                .groupBy("circle", "pair")
                .applyInPandas(repack_pair, _PLACEMENT_SCHEMA)
            )
            placements = scratch.store(
                placements.where("n_sequences = lower_bound").unionByName(repacked)
            )
        placements = materialise(placements)
    return placements.selectExpr(
        *_PIECE_KEY, f"bin * {n_partitions} + part AS sequence_id", "offset"
    ), _extract_certificates(placements)


def _extract_certificates(placements: DataFrame) -> DataFrame:
    return placements.where("bin = 0 AND offset = 0").select(
        "part", "n_sequences", "lower_bound"
    )


def _pair_partitions(partitions: DataFrame, n_groups: int, seed: int) -> DataFrame:
    """Pair partitions at random, assigning each a group (``circle``) and a ``pair`` number within that group."""
    hash_expr = f"xxhash64(part, {seed})"
    pair_expr = f"(row_number() OVER (PARTITION BY circle ORDER BY {hash_expr}) + 1) div 2 AS pair"
    return partitions.selectExpr(
        "part", f"pmod({hash_expr}, {n_groups}) AS circle"
    ).selectExpr("*", pair_expr)


def _assign_bins(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pieces = pieces.sort_values(_PIECE_KEY)
    return pieces.assign(bin=best_fit_decreasing(pieces["length"].to_numpy(), capacity))


def _finalise_partition(partition: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Renumber a partition's bins from 0, compute piece offsets, and add the sequence count and lower bound."""
    partition = partition.sort_values(_PIECE_KEY)
    unique_bins, bin_ids = np.unique(partition["bin"], return_inverse=True)
    offsets = partition.groupby("bin")["length"].cumsum() - partition["length"]
    bound = lower_bound(partition["length"].to_numpy(), capacity)
    return partition.assign(
        bin=bin_ids, offset=offsets, n_sequences=len(unique_bins), lower_bound=bound
    )


def _repack_partition_pair(pair: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack the partially filled bins of two partitions together if doing so reduces the bin count.

    The first partition receives the fullest bins, totalling about as many pieces as it contributed, which tends
    to close the gap to its lower bound.
    """
    first_part = pair["part"].min()
    second_part = pair["part"].max()
    is_full = pair.groupby(["part", "bin"])["length"].transform("sum") == capacity
    repacked = _assign_bins(pair[~is_full], capacity)
    if repacked["bin"].nunique() >= pair[~is_full].groupby(["part", "bin"]).ngroups:
        return pair
    bin_stats = (
        repacked.groupby("bin")["length"]
        .agg(["sum", "size"])
        .sort_values("sum", ascending=False, kind="stable")
    )
    fullest_bins = bin_stats.index[
        bin_stats["size"].cumsum() <= (repacked["part"] == first_part).sum()
    ]
    repacked = repacked.assign(
        part=np.where(repacked["bin"].isin(fullest_bins), first_part, second_part),
        bin=repacked["bin"] + pair["bin"].max() + 1,
    )
    return pd.concat(
        _finalise_partition(partition, capacity)
        for _, partition in pd.concat([pair[is_full], repacked]).groupby("part")
    )
