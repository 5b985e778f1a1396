import pytest

from tallywick.llm import (
    components,
    line_dedup,
    minhash,
    packing,
    scratch,
    simhash,
    token_files,
    words,
)


@pytest.fixture(autouse=True)
def few_rarity_cells(monkeypatch):
    """Shrink the word rarity table so that it builds quickly and has many hash collisions."""
    monkeypatch.setattr(line_dedup, "RARITY_CELLS", 64)


@pytest.fixture(params=["usual", "as_if_large"])
def any_size(request, monkeypatch, settings):
    """Run a test with default size thresholds, then with lower ones to cover large-data paths."""
    if request.param == "as_if_large":
        monkeypatch.setattr(scratch, "MAX_BROADCAST_FILE_BYTES", -1)
        monkeypatch.setattr(words, "SLICE_BYTES", 2_000)
        monkeypatch.setattr(words, "MAX_CACHED_WORDS", 50)
        monkeypatch.setattr(components, "MAX_LINKS_IN_MEMORY", 20)
        monkeypatch.setattr(simhash, "MAX_NODE_SIZE", 12)
        monkeypatch.setattr(minhash, "BLOCK_WEIGHT", 400)
        monkeypatch.setattr(line_dedup, "CROWD", 3)
        monkeypatch.setattr(line_dedup, "WORDS_PER_EXTRA", 4)
        monkeypatch.setattr(packing, "PIECES_PER_SHARD", 40)
        monkeypatch.setattr(token_files, "SEGMENT_IDS", 500)
        monkeypatch.setattr(token_files, "FILE_IDS", 20_000)
        settings("spark.sql.shuffle.partitions", 3)
        settings("spark.sql.autoBroadcastJoinThreshold", -1)
        settings("spark.sql.adaptive.coalescePartitions.enabled", False)
        settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
