"""Every query with an independent SQL statement of its answer is compared with
DuckDB running that SQL over the same Parquet tables, on the regular data and
on the small table set full of nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from shoplens.plans import (
    affinity,
    clickstream,
    core,
    customers,
    exports,
    inventory,
    jobs,
    revenue,
    reviews,
    sales,
    streams,
    tracker,
)
from tests.conftest import assert_same_rows, duck, spark_rows

CASES = {
    "product_recommendations": (reviews.product_recommendations, reviews.PRODUCT_RECOMMENDATIONS_SQL),
    "linked_accounts": (reviews.linked_accounts, reviews.LINKED_ACCOUNTS_SQL),
    "two_way_session_lookup": (exports.two_way_session_lookup, exports.TWO_WAY_SESSION_LOOKUP_SQL),
    "order_attribution": (reviews.order_attribution, reviews.ORDER_ATTRIBUTION_SQL),
    "buyer_cohorts": (reviews.buyer_cohorts, reviews.BUYER_COHORTS_SQL),
    "store_audit_job": (reviews.store_audit_job, reviews.STORE_AUDIT_SQL),
    "clean_sessions": (core.clean_sessions, core.CLEAN_SESSIONS_SQL),
    "clean_transactions": (core.clean_transactions, core.CLEAN_TRANSACTIONS_SQL),
    "clean_users": (core.clean_users, core.CLEAN_USERS_SQL),
    "sessions_with_cart": (core.sessions_with_cart, core.SESSIONS_WITH_CART_SQL),
    "session_device_profile": (core.session_device_profile, core.SESSION_DEVICE_PROFILE_SQL),
    "completed_transactions": (core.completed_transactions, core.COMPLETED_TRANSACTIONS_SQL),
    "user_transactions": (core.user_transactions, core.USER_TRANSACTIONS_SQL),
    "lookup_user_transactions": (core.lookup_user_transactions, core.LOOKUP_USER_TRANSACTIONS_SQL),
    "sample_transaction": (core.sample_transaction, core.SAMPLE_TRANSACTION_SQL),
    "available_products": (core.available_products, core.AVAILABLE_PRODUCTS_SQL),
    "enrich_line_items": (core.enrich_line_items, core.ENRICH_LINE_ITEMS_SQL),
    "current_prices": (core.current_prices, core.CURRENT_PRICES_SQL),
    "transaction_documents": (core.transaction_documents, core.TRANSACTION_DOCUMENTS_SQL),
    "product_documents": (core.product_documents, core.PRODUCT_DOCUMENTS_SQL),
    "transaction_session_context": (core.transaction_session_context, core.TRANSACTION_SESSION_CONTEXT_SQL),
    "sessions_to_cells": (clickstream.sessions_to_cells, clickstream.SESSIONS_TO_CELLS_SQL),
    "upsert_cells": (clickstream.upsert_cells, clickstream.UPSERT_CELLS_SQL),
    "user_lifetime_summary": (customers.user_lifetime_summary, customers.USER_LIFETIME_SUMMARY_SQL),
    "segmentation_thresholds": (customers.segmentation_thresholds, customers.SEGMENTATION_THRESHOLDS_SQL),
    "segmentation_tags": (customers.segmentation_tags, customers.SEGMENTATION_TAGS_SQL),
    "segment_summary": (customers.segment_summary, customers.SEGMENT_SUMMARY_SQL),
    "user_documents": (customers.user_documents, customers.USER_DOCUMENTS_SQL),
    "users_with_tag": (customers.users_with_tag, customers.USERS_WITH_TAG_SQL),
    "report_labels": (customers.report_labels, customers.REPORT_LABELS_SQL),
    "preferred_category": (customers.preferred_category, customers.PREFERRED_CATEGORY_SQL),
    "daily_sales_by_category": (sales.daily_sales_by_category, sales.DAILY_SALES_BY_CATEGORY_SQL),
    "top_categories": (sales.top_categories, sales.TOP_CATEGORIES_SQL),
    "top_category_sales": (sales.top_category_sales, sales.TOP_CATEGORY_SALES_SQL),
    "category_revenue_trend": (sales.category_revenue_trend, sales.CATEGORY_REVENUE_TREND_SQL),
    "dataset_totals": (sales.dataset_totals, sales.DATASET_TOTALS_SQL),
    "category_gross_margin": (sales.category_gross_margin, sales.CATEGORY_GROSS_MARGIN_SQL),
    "referrer_funnel": (clickstream.referrer_funnel, clickstream.REFERRER_FUNNEL_SQL),
    "state_revenue": (revenue.state_revenue, revenue.STATE_REVENUE_SQL),
    "top_states": (revenue.top_states, revenue.TOP_STATES_SQL),
    "revenue_per_user": (revenue.revenue_per_user, revenue.REVENUE_PER_USER_SQL),
    "revenue_spread": (revenue.revenue_spread, revenue.REVENUE_SPREAD_SQL),
    "label_regions": (revenue.label_regions, revenue.LABEL_REGIONS_SQL),
    "product_daily_metrics": (clickstream.product_daily_metrics, clickstream.PRODUCT_DAILY_METRICS_SQL),
    "product_metric_history": (clickstream.product_metric_history, clickstream.PRODUCT_METRIC_HISTORY_SQL),
    "product_performance": (clickstream.product_performance, clickstream.PRODUCT_PERFORMANCE_SQL),
    "page_dwell_times": (clickstream.page_dwell_times, clickstream.PAGE_DWELL_TIMES_SQL),
    "page_transitions": (clickstream.page_transitions, clickstream.PAGE_TRANSITIONS_SQL),
    "recent_user_sessions": (clickstream.recent_user_sessions, clickstream.RECENT_USER_SESSIONS_SQL),
    "user_session_summary": (clickstream.user_session_summary, clickstream.USER_SESSION_SUMMARY_SQL),
    "preview_sessions": (clickstream.preview_sessions, clickstream.PREVIEW_SESSIONS_SQL),
    "classify_sessions": (clickstream.classify_sessions, clickstream.CLASSIFY_SESSIONS_SQL),
    "price_orders": (clickstream.price_orders, clickstream.PRICE_ORDERS_SQL),
    "unmatched_session_orders": (clickstream.unmatched_session_orders, clickstream.UNMATCHED_SESSION_ORDERS_SQL),
    "purchase_journey": (clickstream.purchase_journey, clickstream.PURCHASE_JOURNEY_SQL),
    "product_metrics_to_cells": (clickstream.product_metrics_to_cells, clickstream.PRODUCT_METRICS_TO_CELLS_SQL),
    "multi_product_views": (affinity.multi_product_views, affinity.MULTI_PRODUCT_VIEWS_SQL),
    "coview_pairs": (affinity.coview_pairs, affinity.COVIEW_PAIRS_SQL),
    "product_cooccurrence": (affinity.product_cooccurrence, affinity.PRODUCT_COOCCURRENCE_SQL),
    "top_product_pairs": (affinity.top_product_pairs, affinity.TOP_PRODUCT_PAIRS_SQL),
    "affinity_baseline": (affinity.affinity_baseline, affinity.AFFINITY_BASELINE_SQL),
    "affinity_lift": (affinity.affinity_lift, affinity.AFFINITY_LIFT_SQL),
    "affinity_poisson_check": (affinity.affinity_poisson_check, affinity.AFFINITY_POISSON_CHECK_SQL),
    "label_product_pairs": (affinity.label_product_pairs, affinity.LABEL_PRODUCT_PAIRS_SQL),
    "integrated_funnel": (affinity.integrated_funnel, affinity.INTEGRATED_FUNNEL_SQL),
    "attributed_funnel": (affinity.attributed_funnel, affinity.ATTRIBUTED_FUNNEL_SQL),
    "build_carts": (tracker.build_carts, tracker.BUILD_CARTS_SQL),
    "assemble_sessions": (tracker.assemble_sessions, tracker.ASSEMBLE_SESSIONS_SQL),
    "stock_ledger": (inventory.stock_ledger, inventory.STOCK_LEDGER_SQL),
    "write_clustered_sessions": (exports.write_clustered_sessions, exports.WRITE_CLUSTERED_SQL),
    "write_state_revenue_csv": (exports.write_state_revenue_csv, exports.WRITE_RESULT_CSV_SQL),
    "document_store_load": (exports.document_store_load, exports.DOCUMENT_STORE_LOAD_SQL),
    "clickstream_store_load": (exports.clickstream_store_load, exports.CLICKSTREAM_STORE_LOAD_SQL),
    "spark_analysis_job": (exports.spark_analysis_job, revenue.TOP_STATES_SQL),
    "table_counts": (jobs.table_counts, jobs.TABLE_COUNTS_SQL),
    "stream_cart_reminders": (streams.stream_cart_reminders, streams.STREAM_CART_REMINDERS_SQL),
    "stream_dedupe_events": (streams.stream_dedupe_events, streams.STREAM_DEDUPE_EVENTS_SQL),
    "stream_late_events": (streams.stream_late_events, streams.STREAM_LATE_EVENTS_SQL),
    "stream_product_daily_metrics": (streams.stream_product_daily_metrics, streams.STREAM_PRODUCT_DAILY_METRICS_SQL),
    "stream_funnel_counts": (streams.stream_funnel_counts, streams.STREAM_FUNNEL_COUNTS_SQL),
    "stream_sessionize_events": (streams.stream_sessionize_events, streams.STREAM_SESSIONIZE_EVENTS_SQL),
}

ORDERED = {"product_metric_history"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    import os

    from tests.conftest import data_root

    root = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    got = spark_rows(fn(spark, root))
    want = duck(root, sql)
    assert_same_rows(got, want, ordered=name in ORDERED)
