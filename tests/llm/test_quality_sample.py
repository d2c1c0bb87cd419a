"""Which rows the quality model learns from."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtline.llm.quality import in_share


def test_tiny_shares_still_pick_rows(spark):
    hashed = F.xxhash64("id")
    rows = spark.range(100_000_000)
    # 20 rows are expected of the first share, which is 8,000 rows of 40 billion.
    assert 4 <= rows.where(in_share(hashed, 2e-7)).count() <= 45
    assert rows.limit(1000).where(in_share(hashed, 1.0)).count() == 1000
