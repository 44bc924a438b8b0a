import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from fleetlife.llm.fingerprints import ChunkingConfig, gear_hashes
from tests.helpers import rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words

GEAR_TABLE = [int(gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)]


def chunk_byte_by_byte(data, bits):
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 2**32
        size = end - start
        zero_bits = bits + 2 if size <= 2**bits else bits - 2
        if (
            end == len(data)
            or size == 4 * 2**bits
            or (size >= 2**bits // 2 and rolling_hash >> (32 - zero_bits) == 0)
        ):
            chunks.append(data[start:end])
            start = end
    return chunks


@pytest.mark.parametrize("bits", [6, 8])
def test_fingerprints_match_reference_chunker(spark, sample_texts, bits):
    texts = [*EDGE_CASE_TEXTS, *sample_texts[:60], *EDGE_CASE_TEXTS]
    actual = rows(
        documents(spark, texts).select(
            "doc_id", ChunkingConfig(bits).fingerprint("text")
        )
    )
    for (_, fingerprint), text in zip(actual, texts, strict=True):
        chunks = chunk_byte_by_byte((text or "").encode(), bits)
        expected = {
            xxhash.xxh3_64_intdigest(chunk) >> bits + 2 << bits + 2 | len(chunk) - 1
            for chunk in chunks
        }
        assert fingerprint == sorted(np.array(list(expected), np.uint64).view(np.int64))


def test_containment_is_shift_resistant_and_proportional_to_overlap(spark):
    text = " ".join(generate_words("own", 2000))
    other = " ".join(generate_words("other", 2000))
    cases = [
        (text, text, 1, 1),
        (text, "shift " + text, 0.97, 1),
        (text, other + text + other, 0.96, 1),
        (text, text[: len(text) // 2] + other, 0.46, 0.51),
        (text, other, 0, 0),
        (None, "", 1, 1),
        ("", text, 0, 0),
        (text, None, 0, 0),
    ]
    chunking = ChunkingConfig()
    pairs = spark.createDataFrame([case[:2] for case in cases], "a string, b string")
    scores = pairs.select(
        chunking.containment(chunking.fingerprint("a"), chunking.fingerprint("b"))
    ).collect()
    assert all(
        low <= score <= high
        for (score,), (_, _, low, high) in zip(scores, cases, strict=True)
    )
    assert (
        documents(spark, []).select(chunking.fingerprint(col("text"))).collect() == []
    )
