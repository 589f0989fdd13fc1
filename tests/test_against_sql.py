"""Every job that has a plain-SQL statement of its result agrees with it on DuckDB.

Run on the smallest scale and on the odd-row tables (NULLs, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest

import oracle
from scrubline.plans import customers, inventory, order_items, orders, products, profiling, reviews, submissions
from scrubline.streaming import jobs as streams

CASES = [
    (customers.customer_name_audit, customers.CUSTOMER_NAME_AUDIT_SQL),
    (customers.email_audit, customers.EMAIL_AUDIT_SQL),
    (customers.phone_audit, customers.PHONE_AUDIT_SQL),
    (customers.postal_code_audit, customers.POSTAL_CODE_AUDIT_SQL),
    (customers.registration_date_audit, customers.REGISTRATION_DATE_AUDIT_SQL),
    (customers.birth_date_audit, customers.BIRTH_DATE_AUDIT_SQL),
    (customers.loyalty_members_without_email, customers.LOYALTY_MEMBERS_WITHOUT_EMAIL_SQL),
    (customers.duplicate_emails, customers.DUPLICATE_EMAILS_SQL),
    (customers.sentinel_values, customers.SENTINEL_VALUES_SQL),
    (customers.customer_ages, customers.CUSTOMER_AGES_SQL),
    (customers.normalize_emails, customers.NORMALIZE_EMAILS_SQL),
    (customers.standardize_phones, customers.STANDARDIZE_PHONES_SQL),
    (customers.mark_postal_codes, customers.MARK_POSTAL_CODES_SQL),
    (customers.city_dictionary, customers.CITY_DICTIONARY_SQL),
    (customers.standardize_cities, customers.STANDARDIZE_CITIES_SQL),
    (customers.customer_survivor_map, customers.CUSTOMER_SURVIVOR_MAP_SQL),
    (customers.alias_customer_map, customers.ALIAS_CUSTOMER_MAP_SQL),
    (customers.merge_duplicate_customers, customers.MERGE_DUPLICATE_CUSTOMERS_SQL),
    (customers.merge_alias_customers, customers.MERGE_ALIAS_CUSTOMERS_SQL),
    (customers.orders_per_surviving_customer, customers.ORDERS_PER_SURVIVING_CUSTOMER_SQL),
    (customers.customers_without_orders, customers.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (customers.clean_customers, customers.CLEAN_CUSTOMERS_SQL),
    (customers.resolve_alias_chains, customers.RESOLVE_ALIAS_CHAINS_SQL),
    (order_items.clean_order_items, order_items.CLEAN_ORDER_ITEMS_SQL),
    (order_items.order_line_reconciliation, order_items.ORDER_LINE_RECONCILIATION_SQL),
    (profiling.column_null_profile, profiling.COLUMN_NULL_PROFILE_SQL),
    (profiling.repair_change_counts, profiling.REPAIR_CHANGE_COUNTS_SQL),
    (profiling.load_raw_tables, profiling.LOAD_RAW_TABLES_SQL),
    (profiling.approx_top_products, profiling.APPROX_TOP_PRODUCTS_SQL),
    (orders.order_date_audit_sample, orders.ORDER_DATE_AUDIT_SAMPLE_SQL),
    (orders.normalize_order_dates, orders.NORMALIZE_ORDER_DATES_SQL),
    (orders.repeated_customer_day_orders, orders.REPEATED_CUSTOMER_DAY_ORDERS_SQL),
    (orders.dedupe_orders_cascade, orders.DEDUPE_ORDERS_CASCADE_SQL),
    (orders.missing_payment_by_status, orders.MISSING_PAYMENT_BY_STATUS_SQL),
    (orders.unpaid_open_orders, orders.UNPAID_OPEN_ORDERS_SQL),
    (orders.non_positive_order_totals, orders.NON_POSITIVE_ORDER_TOTALS_SQL),
    (orders.repeat_customers, orders.REPEAT_CUSTOMERS_SQL),
    (orders.latest_order_versions, orders.LATEST_ORDER_VERSIONS_SQL),
    (orders.late_arriving_orders, orders.LATE_ARRIVING_ORDERS_SQL),
    (orders.clean_orders, orders.CLEAN_ORDERS_SQL),
    (order_items.lines_per_order, order_items.LINES_PER_ORDER_SQL),
    (order_items.lines_per_product, order_items.LINES_PER_PRODUCT_SQL),
    (order_items.repeated_order_product_pairs, order_items.REPEATED_ORDER_PRODUCT_PAIRS_SQL),
    (order_items.quantity_audit, order_items.QUANTITY_AUDIT_SQL),
    (order_items.line_price_audit, order_items.LINE_PRICE_AUDIT_SQL),
    (order_items.orphan_order_lines, order_items.ORPHAN_ORDER_LINES_SQL),
    (order_items.reassign_orphan_lines, order_items.REASSIGN_ORPHAN_LINES_SQL),
    (order_items.extract_returns, order_items.EXTRACT_RETURNS_SQL),
    (order_items.append_returns, order_items.APPEND_RETURNS_SQL),
    (order_items.export_returns_csv, order_items.EXTRACT_RETURNS_SQL),
    (products.product_name_audit, products.PRODUCT_NAME_AUDIT_SQL),
    (products.duplicate_product_names, products.DUPLICATE_PRODUCT_NAMES_SQL),
    (products.canonical_category_counts, products.CANONICAL_CATEGORY_COUNTS_SQL),
    (products.category_price_quartiles, products.CATEGORY_PRICE_QUARTILES_SQL),
    (products.category_price_outliers, products.CATEGORY_PRICE_OUTLIERS_SQL),
    (products.launch_date_audit, products.LAUNCH_DATE_AUDIT_SQL),
    (products.product_value_audit, products.PRODUCT_VALUE_AUDIT_SQL),
    (products.price_extremes, products.PRICE_EXTREMES_SQL),
    (products.category_price_combinations, products.CATEGORY_PRICE_COMBINATIONS_SQL),
    (products.clean_products, products.CLEAN_PRODUCTS_SQL),
    (inventory.inventory_audit, inventory.INVENTORY_AUDIT_SQL),
    (inventory.clean_inventory, inventory.CLEAN_INVENTORY_SQL),
    (profiling.spelling_variants, profiling.SPELLING_VARIANTS_SQL),
    (profiling.repeated_ids, profiling.REPEATED_IDS_SQL),
    (profiling.referential_integrity_report, profiling.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (profiling.value_frequencies, profiling.VALUE_FREQUENCIES_SQL),
    (profiling.numeric_summaries, profiling.NUMERIC_SUMMARIES_SQL),
    (profiling.date_ranges, profiling.DATE_RANGES_SQL),
    (profiling.rule_violation_counts, profiling.RULE_VIOLATION_COUNTS_SQL),
    (profiling.text_encoding_profile, profiling.TEXT_ENCODING_PROFILE_SQL),
    (reviews.city_category_brand_audit, reviews.CITY_CATEGORY_BRAND_AUDIT_SQL),
    (reviews.orders_without_customer_or_date, reviews.ORDERS_WITHOUT_CUSTOMER_OR_DATE_SQL),
    (reviews.quantity_and_launch_extremes, reviews.QUANTITY_AND_LAUNCH_EXTREMES_SQL),
    (reviews.returns_ledger, reviews.RETURNS_LEDGER_SQL),
    (reviews.order_total_consistency, reviews.ORDER_TOTAL_CONSISTENCY_SQL),
    (submissions.remove_repeated_submissions, submissions.REMOVE_REPEATED_SUBMISSIONS_SQL),
    (streams.stream_order_upsert, orders.LATEST_ORDER_VERSIONS_SQL),
    (streams.stream_line_dedup, streams.STREAM_LINE_DEDUP_SQL),
    (streams.stream_returns_capture, streams.STREAM_RETURNS_CAPTURE_SQL),
    (streams.stream_order_validation, streams.STREAM_ORDER_VALIDATION_SQL),
    (streams.stream_daily_order_quality, streams.STREAM_DAILY_ORDER_QUALITY_SQL),
    (streams.stream_orphan_line_watch, streams.STREAM_ORPHAN_LINE_WATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_scale(spark, fresh_dir, job, sql):
    assert oracle.diff(job(spark, fresh_dir), oracle.duck(fresh_dir), sql) is None


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql):
    assert oracle.diff(job(spark, odd_dir), oracle.duck(odd_dir), sql) is None
