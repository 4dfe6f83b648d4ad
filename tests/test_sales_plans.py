"""Sales and shopper queries against their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from quarry.plans import sales as S
from tests.oracle import assert_same, duck

CASES = [
    ("top_spenders_report", S.TOP_SPENDERS_SQL),
    ("spend_by_shopper", S.SPEND_BY_SHOPPER_SQL),
    ("item_sale_counts", S.ITEM_SALE_COUNTS_SQL),
    ("item_revenue", S.ITEM_REVENUE_SQL),
    ("sales_of_item", S.SALES_OF_ITEM_SQL),
    ("largest_sale_per_shopper", S.LARGEST_SALE_PER_SHOPPER_SQL),
    ("sale_amount_range", S.SALE_AMOUNT_RANGE_SQL),
    ("largest_sale", S.LARGEST_SALE_SQL),
    ("total_sales_amount", S.TOTAL_SALES_AMOUNT_SQL),
    ("threshold_discount_totals", S.THRESHOLD_DISCOUNT_TOTALS_SQL),
    ("item_discount_totals", S.ITEM_DISCOUNT_TOTALS_SQL),
    ("sale_discount_amounts", S.SALE_DISCOUNT_AMOUNTS_SQL),
    ("mean_sale_per_shopper", S.MEAN_SALE_PER_SHOPPER_SQL),
    ("sales_quarantine", S.SALES_QUARANTINE_SQL),
    ("malformed_line_count", S.MALFORMED_LINE_COUNT_SQL),
    ("sales_with_shopper_names", S.SALES_WITH_SHOPPER_NAMES_SQL),
    ("sales_with_current_city", S.SALES_WITH_CURRENT_CITY_SQL),
    ("customer_shards", S.CUSTOMER_SHARDS_SQL),
    ("sales_of_shopper", S.SALES_OF_SHOPPER_SQL),
    ("items_per_shopper", S.ITEMS_PER_SHOPPER_SQL),
    ("sales_text_export", S.SALES_TEXT_EXPORT_SQL),
    ("sales_sequence_roundtrip", S.SALES_SEQUENCE_ROUNDTRIP_SQL),
    ("sales_bucketed_table", S.SALES_BUCKETED_TABLE_SQL),
    ("sales_day_folder_query", S.SALES_DAY_FOLDER_QUERY_SQL),
    ("sales_kv_text_table", S.SALES_KV_TEXT_TABLE_SQL),
    ("shoppers_in_city", S.SHOPPERS_IN_CITY_SQL),
    ("shopper_name_cards", S.SHOPPER_NAME_CARDS_SQL),
    ("shopper_format_roundtrip", S.SHOPPER_FORMAT_ROUNDTRIP_SQL),
    ("shopper_catalog_tables", S.SHOPPER_CATALOG_TABLES_SQL),
    ("shopper_merged_schema", S.SHOPPER_MERGED_SCHEMA_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(S, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES[:16], ids=[c[0] for c in CASES[:16]])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    con = duck(odd_dir)
    assert_same(getattr(S, name)(spark, odd_dir), con, sql, min_rows=0)
