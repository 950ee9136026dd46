import os

import pytest

from lowrank.llm import blocks


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use fewer shuffle partitions, since task startup dominates these operators' many short stages."""
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def small_blocks(monkeypatch):
    """Split a small corpus into many blocks and shards to simulate a large one."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(blocks, "SHARD_KEYS", 500)
