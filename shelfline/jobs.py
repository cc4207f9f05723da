"""Registry of the jobs exposed by the CLI, grouped by area."""

from shelfline.models import (
    delivery_time,
    demand,
    lapse,
    policy_backtest,
    pricing,
    recommendations,
    segments,
    substitutes,
)
from shelfline.plans import (
    daily_sales,
    exchange,
    importing,
    inserts,
    loading,
    member_export,
    period_close,
    report_suite,
    sales_mart,
    uploads,
)
from shelfline.quality import checks, conform, folded, profile, reconciliation
from shelfline.reports import (
    baskets,
    catalog,
    estimates,
    members,
    procurement,
    replenishment,
    sales,
    stock,
)
from shelfline.streaming import receipts, shelves, terminals, tills
from shelfline.workflows import (
    corrections,
    deliveries,
    orders,
    purchases,
    reorders,
    replay,
    requests,
    statuses,
)

AREAS = {
    "Loading and publishing": [
        profile.load_tables,
        loading.load_dataset,
        loading.write_tables,
        uploads.append_batch,
        inserts.insert_rows,
        daily_sales.daily_store_sales_merge,
        report_suite.run_report_suite,
        sales_mart.build_sales_mart,
        member_export.consented_member_export,
        importing.import_relations,
        exchange.export_relations,
        exchange.query_relations,
    ],
    "Data quality": [
        checks.check_not_null,
        checks.check_primary_keys,
        checks.check_unique,
        checks.check_foreign_keys,
        checks.check_domains,
        folded.check_folded_relations,
        conform.conform_table,
        reconciliation.sale_total_reconciliation,
        reconciliation.order_status_reconciliation,
        reconciliation.receipt_exceptions,
        reconciliation.price_outliers,
        reconciliation.after_hours_sales,
        reconciliation.unusual_store_days,
    ],
    "Requests": [
        requests.assign_ids,
        purchases.apply_purchases,
        corrections.update_inventory,
        orders.create_purchase_orders,
        reorders.auto_reorder,
        reorders.auto_reorder_on_request,
        deliveries.process_deliveries,
        statuses.update_order_status,
        replay.replay_request_log,
        replay.replay_closing_inventory,
        replay.lost_sales,
        period_close.close_and_reorder,
    ],
    "Sales": [
        sales.top_products_by_store,
        sales.top_products_by_region,
        sales.top_stores_by_sales,
        sales.brand_head_to_head,
        sales.sales_rollup,
        sales.product_margin,
        sales.revenue_bridge,
        sales.abc_classes_by_store,
        sales.price_history,
        sales.assortment_gaps,
        estimates.approx_basket_value_quantiles,
    ],
    "Baskets": [
        baskets.bought_together,
        baskets.bought_together_all,
        baskets.basket_association_rules,
        baskets.frequent_product_sets,
        baskets.product_basket_centrality,
    ],
    "Catalog": [
        catalog.search_products,
        catalog.search_request_results,
        catalog.product_detail,
        catalog.product_availability,
        catalog.product_subclasses,
        catalog.category_sales_rollup,
    ],
    "Stock": [
        stock.store_inventory,
        stock.low_stock,
        stock.stock_cover,
        stock.inventory_valuation,
        stock.expiring_stock,
        stock.stock_ledger,
        stock.stock_aging,
        stock.phantom_stock,
        stock.similar_store_ranges,
        replenishment.reorder_candidates,
        replenishment.net_reorder_plan,
        replenishment.stock_transfer_plan,
        replenishment.reorder_level_proposal,
    ],
    "Procurement": [
        procurement.open_purchase_orders,
        procurement.order_fulfillment,
        procurement.supplier_orders,
        procurement.supplier_prices,
        procurement.supplier_brands,
        procurement.supplier_scorecard,
        procurement.overdue_order_lines,
        procurement.procurement_overspend,
        procurement.supplier_dependency,
    ],
    "Members": [
        members.customer_purchase_history,
        members.member_rfm_scores,
        members.member_cohort_retention,
        members.member_identity_clusters,
        members.shared_cards,
        estimates.approx_product_reach,
        estimates.product_reach_between,
        estimates.approx_brand_overlap,
    ],
    "Streams": [
        tills.stream_sale_ingest,
        tills.stream_hourly_store_sales,
        tills.stream_weekly_best_sellers,
        tills.stream_member_visits,
        shelves.stream_purchases,
        shelves.stream_inventory_updates,
        shelves.stream_low_stock_alerts,
        receipts.stream_order_completion,
        terminals.stream_requests,
    ],
    "Models": [
        demand.demand_forecast,
        policy_backtest.reorder_policy_backtest,
        delivery_time.delivery_time_forecast,
        delivery_time.score_delivery_times,
        pricing.price_elasticity,
        pricing.promotion_uplift,
        substitutes.product_substitutes,
        recommendations.member_recommendations,
        lapse.member_lapse_scores,
        lapse.score_member_lapse,
        segments.member_segments,
        segments.assign_member_segments,
        segments.store_traffic_clusters,
    ],
}

JOBS = {job.__name__: job for jobs in AREAS.values() for job in jobs}
