"""The published receivables mart: what it holds, where rows without a key go, and a second publication."""

import os

import pytest

from lakestage.functions.receivables import RECEIVABLE_KEY, has_full_key
from lakestage.plans import mart


@pytest.fixture
def odd(spark, data_dir):
    return [spark.read.parquet(os.path.join(data_dir, "odd", f"{t}.parquet")) for t in ("receivable_items", "gl_account_texts", "units")]


def test_every_line_is_published_once_or_quarantined(spark, odd, tmp_path):
    items, texts, units = odd
    table, quarantine = str(tmp_path / "mart"), str(tmp_path / "quarantine")
    published = mart.publish_receivables_mart(items, texts, units, table, quarantine)
    keys = items.where(has_full_key()).select(*RECEIVABLE_KEY)
    assert published.count() == published.select(*RECEIVABLE_KEY).distinct().count() == keys.distinct().count()
    assert published.select(*RECEIVABLE_KEY).exceptAll(keys.distinct()).isEmpty()
    without = items.where(~has_full_key())
    kept = spark.read.parquet(quarantine)
    assert without.count() and kept.exceptAll(without).isEmpty() and without.exceptAll(kept).isEmpty()
