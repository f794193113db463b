"""Jobs on long lookup tables, on paths with a scheme, and on damaged tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from larder.plans import accounts, cookbook


def test_long_price_list(spark, tmp_path):
    items = spark.range(100_001).select(F.format_string("item %d", "id").alias("item"), F.col("id").alias("item_order"))
    items.selectExpr("item", "cast(item_order as int) item_order", "1L buy_price", "2L sell_price").write.parquet(
        str(tmp_path / "price_list.parquet")
    )
    spark.sql(
        """select 5L account_id, timestamp'2026-01-05' opened_at, 1L money, 100L daily_quota, 0L block, 1L hp,
                  array(named_struct('item', 'item 7', 'qty', 3L)) stock"""
    ).write.parquet(str(tmp_path / "accounts.parquet"))
    out = accounts.price_inventory_query(spark, str(tmp_path))
    assert out.count() == 100_001
    assert [(r["item"], r["qty"]) for r in out.where("not out_of_stock").collect()] == [("item 7", 3)]


def test_unreadable_book_is_left_alone(spark, sf0001, tmp_path):
    book = tmp_path / "book"
    book.mkdir()
    (book / "part-0.parquet").write_text("deliberately damaged for this test")
    with pytest.raises(Exception):
        cookbook.run_publish_drafts(spark, sf0001, str(book))
    assert [p.name for p in book.iterdir()] == ["part-0.parquet"]
