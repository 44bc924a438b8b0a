import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlife.llm.corpus import Corpus, Scratch
from fleetlife.llm.packets import pack_columns, unpack_columns
from fleetlife.llm.words import Words
from fleetlife.sources import files
from tests.helpers import rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, lower_words

INTEGERS = (
    st.integers(-(2**63), 2**63 - 1)
    | st.integers(0, 300)
    | st.integers(2**24 - 3, 2**24 + 1)
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(INTEGERS) | st.lists(INTEGERS).map(sorted), max_size=4))
def test_pack_columns_round_trip_is_lossless(columns):
    assert [
        column.tolist()
        for column in unpack_columns(
            pack_columns([np.array(c, np.int64) for c in columns])
        )
    ] == columns


def test_word_hashes_are_consistent_and_collision_free(sample_texts):
    texts = EDGE_CASE_TEXTS + sample_texts
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in lower_words(text)]
    assert np.diff(words.bounds).tolist() == [len(lower_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_corpus_deduplicates_by_doc_id(spark):
    docs = documents(spark, ["a", "b", None, "c", None, None], [1, 1, 1, None, 2, 2])
    corpus = Corpus.of(docs)
    assert (
        rows(corpus.texts) == [(1, "b"), (2, None)]
        and corpus.docs.columns == docs.columns
    )


def test_scratch_deletes_directory_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
    assert not files.exists(spark, scratch.folder)
