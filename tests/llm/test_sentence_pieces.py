import hashlib
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fleetlife.llm import jobs, sentence_pieces
from fleetlife.llm.corpus import resolve_tokenizer_path
from fleetlife.llm.segment_cache import SegmentCache
from fleetlife.llm.sentence_pieces import (
    SentencePieceModel,
    decode_ids,
    encode_texts,
    merge_symbols,
)
from tests.helpers import rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents


def read_model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL).read_bytes()


@cache
def own_and_library():
    return SentencePieceModel(read_model_bytes()), SentencePieceProcessor(
        model_proto=read_model_bytes()
    )


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaaaa", {"aa": 1, "aaa": 1}) == ["aaa", "aa"]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\n\r\tethé<s>")))
def test_encode_matches_sentencepiece(texts):
    model, reference = own_and_library()
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == [
        reference.encode(text) for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 31999)
            | st.integers(0, 270)
            | st.sampled_from([0, 1, 2, 28705, 198, 172])
        )
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(id_lists):
    model, reference = own_and_library()
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids) for ids in id_lists
    ]


def test_encode_raises_on_incorrect_merge(monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda text, costs: list(text)
    )
    with pytest.raises(ValueError, match="differ"):
        SentencePieceModel(read_model_bytes()).encode(pa.array(["hello"]))


def test_segment_cache_resets_when_full():
    cache = SegmentCache(capacity=10)
    for words in (["ab", "", "ab", "c"], ["c", "de", "ab", "c"]):
        ids = cache.encode(
            pa.array(words),
            np.array([0, 0, 4]),
            lambda misses: [list(word.encode()) for word in misses],
        )
        assert ids.to_pylist() == [[], list("".join(words).encode())]


def test_document_round_trip_matches_sentencepiece(spark, sample_texts, tmp_path):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [*EDGE_CASE_TEXTS, *sample_texts]
    reference = own_and_library()[1]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    encoded = enumerate(reference.encode(text or "") for text in texts)
    expected = [
        (
            i,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(reference.decode(ids)),
        )
        for i, ids in encoded
    ]
    assert rows(jobs.round_trip_pieces(spark, str(tmp_path))) == expected


def test_round_trip_preserves_all_rows(spark):
    path = resolve_tokenizer_path(jobs.PIECE_MODEL)
    docs_df = documents(spark, [" a  b\n", " a  b\n", None], [1, 1, None])
    assert rows(decode_ids(encode_texts(docs_df, path), path)) == [
        (None, ""),
        (1, " a  b\n"),
        (1, " a  b\n"),
    ]
    assert encode_texts(documents(spark, []), path).count() == 0
