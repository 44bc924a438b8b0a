import pyarrow.parquet as pq
import pytest

from fleetlife.llm.corpus import FAN_OUT_SETTING, SHARD_BYTES_SETTING


@pytest.fixture(scope="session")
def sample_texts(tiny_dir):
    return (
        pq.read_table(f"{tiny_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture
def many_shards(configure):
    """Lower the shard size and fan-out to force a two-stage shuffle."""
    configure(SHARD_BYTES_SETTING, "40000")
    configure(FAN_OUT_SETTING, "5")
