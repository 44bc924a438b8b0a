import os
import random
import zlib
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlife.llm import jobs
from fleetlife.llm.bins import best_fit_decreasing, lower_bound
from fleetlife.llm.corpus import resolve_tokenizer_path
from fleetlife.llm.packing import pack_documents, place_pieces, token_pieces
from tests.helpers import rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents

TOKENIZER_EDGE_CASES = [
    "It's 12 'S <|endoftext|>a<|startoftext|> e\u0301 \u0301 ΟΔΟΣ Σ",
    "a " * 4095,
    "a " * 4096,
]


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def assert_contiguous(placements, capacity):
    for _, sequence in placements.sort_values("offset").groupby("sequence_id"):
        assert (
            sequence["offset"].tolist()
            == (sequence["length"].cumsum() - sequence["length"]).tolist()
        )
        assert sequence["length"].sum() <= capacity


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=6))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(sizes):
    def count_next_fit_bins(ordered_sizes):
        n_bins, remaining = 0, 0
        for size in ordered_sizes:
            n_bins, remaining = (
                (n_bins, remaining - size)
                if size <= remaining
                else (n_bins + 1, 30 - size)
            )
        return n_bins

    bins = best_fit_decreasing(np.array(sizes), 30)
    assert np.bincount(bins, sizes).max() <= 30
    optimum = min(map(count_next_fit_bins, permutations(sizes)))
    assert (
        sum(sizes) / 30 <= lower_bound(np.array(sizes), 30) <= optimum <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_size_bound():
    assert (
        lower_bound(np.array([51] * 10), 100) == 10
        and lower_bound(np.array([34] * 10), 100) == 5
    )


def test_piece_token_ids_match_reference_tokenizer(spark, sample_texts, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES, *sample_texts]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    placements = jobs.pack_sequences(spark, str(tmp_path))
    expected = [
        (
            i,
            start // 4096,
            start,
            len(ids[start:][:4096]),
            zlib.crc32(np.array(ids[start:][:4096], "<u4")),
        )
        for i, ids in enumerate(reference_token_ids(jobs.PACKING_TOKENIZER, texts))
        for start in range(0, len(ids), 4096)
    ]
    assert rows(placements.drop("sequence_id", "offset")) == expected
    placements = placements.toPandas()
    assert_contiguous(placements, 4096)
    assert (
        placements["sequence_id"].nunique()
        <= lower_bound(placements["length"].to_numpy(), 4096) + 1
    )


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_sequences_contain_each_document_exactly_once(spark, name):
    texts = ["one two  three", None, "four\nfive " * 3, "six"]
    docs = documents(spark, [*texts, "six", "no id"], [0, 1, 2, 3, 3, None])
    packing = pack_documents(docs, resolve_tokenizer_path(name), 16)
    actual = []
    for sequence in packing.sequences().collect():
        pieces = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        actual += zip(sequence.doc_ids, (piece.tolist() for piece in pieces))
    assert sorted(actual) == list(enumerate(reference_token_ids(name, texts)))


def test_exchange_rounds_reduce_sequence_count_and_certificates_are_valid(spark):
    rng = random.Random(3)
    piece_rows = [(i, 0, rng.randint(15, 60)) for i in range(900)]
    pieces = spark.createDataFrame(piece_rows, "doc_id long, piece int, length long")
    baseline, _ = place_pieces(pieces, 100, partition_pieces=30, rounds=0)
    repacked, certificates = place_pieces(pieces, 100, partition_pieces=30)
    placements = repacked.join(pieces, ["doc_id", "piece"]).toPandas()
    certificates = certificates.toPandas()
    assert sorted(placements["doc_id"]) == list(range(900))
    assert_contiguous(placements, 100)
    baseline_count = baseline.select("sequence_id").distinct().count()
    assert (
        placements["sequence_id"].nunique()
        == certificates["n_sequences"].sum()
        < baseline_count
    )
    assert (certificates["lower_bound"] <= certificates["n_sequences"]).all()


def test_packing_empty_input_returns_empty_tables(spark):
    pieces = token_pieces(
        documents(spark, []), resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    )
    assert [df.count() for df in place_pieces(pieces)] == [0, 0]
