import pytest

from tests.support import LARGE_TABLE_CONF, configured


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower thresholds so that a few hundred rows overflow blocks and buckets, and disable size-based broadcasts."""
    monkeypatch.setattr("shelfcast.llm.cells.BLOCK_ITEMS", 16)
    monkeypatch.setattr("shelfcast.llm.packets.RECORDS_PER_BUCKET", 5000)
    monkeypatch.setattr("shelfcast.llm.jaccard.MIN_HOT_HOLDERS", 40)
    with configured(spark, LARGE_TABLE_CONF):
        yield
