"""Report and analysis jobs over a folder of raw tables.

Each job takes a Spark session and the folder holding the raw tables and
returns a DataFrame. Parameters default to the traced customer, order and
cohort used in this project's examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.jobs.warehouse import fact_order_positions, fact_orders
from storeledger.plans import analyses, approx, baskets, core, flows, history, households, kpis, marts, restatement, staging, views
from storeledger.settings import new_run_dir
from storeledger.sources.tables import TableStore
from storeledger.sources.raw import read_raw
from storeledger.sources.stage_csv import parse_once, typed_records

TRACED_CUSTOMER = analyses.TRACED_CUSTOMER
TRACED_ORDER = analyses.TRACED_ORDER
COHORT = ("st-100000001", "st-100000002")


def _orders(spark, folder):
    return staging.stg_orders(read_raw(spark, folder, "raw_orders"))


def customer_orders(spark: SparkSession, folder: str, customer_id: str = TRACED_CUSTOMER) -> DataFrame:
    return analyses.customer_orders(_orders(spark, folder), customer_id)


def order_line_revenue(spark: SparkSession, folder: str, order_id: int = TRACED_ORDER) -> DataFrame:
    return analyses.order_line_revenue(fact_order_positions(spark, folder), order_id)


def high_value_lines(spark: SparkSession, folder: str, threshold: float = analyses.HIGH_VALUE_THRESHOLD) -> DataFrame:
    return analyses.high_value_lines(fact_order_positions(spark, folder), threshold)


def customer_order_lines(spark: SparkSession, folder: str, customer_id: str = TRACED_CUSTOMER) -> DataFrame:
    return analyses.customer_order_lines(_orders(spark, folder), fact_order_positions(spark, folder), customer_id)


def line_revenue_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.line_revenue_stats(fact_order_positions(spark, folder))


def unit_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.unit_price_stats(fact_order_positions(spark, folder))


def customer_revenue_by_event(spark: SparkSession, folder: str, customer_id: str = TRACED_CUSTOMER) -> DataFrame:
    return analyses.customer_revenue_by_event(_orders(spark, folder), fact_order_positions(spark, folder), customer_id)


def orders_by_event(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.orders_by_event(read_raw(spark, folder, "raw_orders"))


def daily_delivered_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.daily_delivered_revenue(read_raw(spark, folder, "raw_orders"))


def duplicate_product_names(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.duplicate_product_names(read_raw(spark, folder, "raw_products"))


def shared_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.shared_addresses(read_raw(spark, folder, "raw_customers"))


def base_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.base_product_versions(staging.stg_products(read_raw(spark, folder, "raw_products")))


def product_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.product_variant_groups(staging.stg_products(read_raw(spark, folder, "raw_products")))


def cohort_retention(spark: SparkSession, folder: str, cohort: tuple[str, ...] = COHORT) -> DataFrame:
    return marts.cohort_retention(_orders(spark, folder), cohort)


def signed_sales_ledger(spark: SparkSession, folder: str, customer_id: str = TRACED_CUSTOMER) -> DataFrame:
    shops = staging.stg_shops(read_raw(spark, folder, "raw_shops"))
    return marts.signed_sales_ledger(fact_orders(spark, folder), fact_order_positions(spark, folder), shops, customer_id)


def _shops(spark, folder):
    return staging.stg_shops(read_raw(spark, folder, "raw_shops"))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.customer_lifetime_summary(_orders(spark, folder), fact_order_positions(spark, folder))


def top_products_by_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_products_by_net_revenue(_orders(spark, folder), fact_order_positions(spark, folder))


def base_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    products = core.dim_product(staging.stg_products(read_raw(spark, folder, "raw_products")))
    return kpis.base_product_revenue(_orders(spark, folder), fact_order_positions(spark, folder), products)


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.return_rate_by_product(_orders(spark, folder), fact_order_positions(spark, folder))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    customers = core.dim_customer(staging.stg_customers(read_raw(spark, folder, "raw_customers")))
    return kpis.revenue_by_country(_orders(spark, folder), fact_order_positions(spark, folder), customers)


def rep_customer_retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """The retention mart over the raw orders, without storing it."""
    return marts.customer_retention(_orders(spark, folder))


def retention_by_shop(spark: SparkSession, folder: str) -> DataFrame:
    return marts.customer_retention(_orders(spark, folder), keys=["shop_id"])


def shipping_lag_by_shop(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.shipping_lag_by_shop(_orders(spark, folder))


def shop_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.shop_monthly_kpis(_orders(spark, folder), fact_order_positions(spark, folder), _shops(spark, folder))


def latest_order_status(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.latest_order_status(read_raw(spark, folder, "raw_orders"))


def dedupe_order_positions(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.dedupe_order_positions(fact_order_positions(spark, folder))


def scd2_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the customer history table."""
    h = history.customer_history(staging.stg_customers(read_raw(spark, folder, "raw_customers")))
    return TableStore(spark, new_run_dir(spark, "scd2_customer_history")).publish("d_customer_history", h)


def scd2_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the product history table."""
    h = history.product_history(staging.stg_products(read_raw(spark, folder, "raw_products")))
    return TableStore(spark, new_run_dir(spark, "scd2_product_history")).publish("d_products_history", h)


def household_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return households.household_clusters(read_raw(spark, folder, "raw_customers"))


def approx_retention_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_retention_counts(_orders(spark, folder))


def approx_line_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_line_amount_quantiles(_orders(spark, folder), fact_order_positions(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(read_raw(spark, folder, "raw_order_positions"))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return flows.order_status_transitions(read_raw(spark, folder, "raw_orders"))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return flows.payment_method_mix(_orders(spark, folder), fact_order_positions(spark, folder))


def late_entered_orders(spark: SparkSession, folder: str) -> DataFrame:
    return flows.late_entered_orders(read_raw(spark, folder, "raw_orders"))


def revenue_by_calendar_period(spark: SparkSession, folder: str) -> DataFrame:
    return flows.revenue_by_calendar_period(_orders(spark, folder), fact_order_positions(spark, folder), _shops(spark, folder))


def current_shop_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return views.current_shop_revenue(read_raw(spark, folder, "raw_orders"), fact_order_positions(spark, folder), _shops(spark, folder))


def intake_vs_revenue_by_location(spark: SparkSession, folder: str) -> DataFrame:
    customers = core.dim_customer(staging.stg_customers(read_raw(spark, folder, "raw_customers")))
    return views.intake_vs_revenue_by_location(
        _orders(spark, folder), fact_order_positions(spark, folder), _shops(spark, folder), customers
    )


def acquisition_cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return views.acquisition_cohort_matrix(_orders(spark, folder), fact_order_positions(spark, folder))


def order_lines_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with the customer's and product's attributes on the order date."""
    return baskets.order_lines_as_of(
        fact_orders(spark, folder), fact_order_positions(spark, folder),
        history.customer_history(staging.stg_customers(read_raw(spark, folder, "raw_customers"))),
        history.product_history(staging.stg_products(read_raw(spark, folder, "raw_products"))),
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products most often ordered together with each product."""
    return baskets.products_bought_together(read_raw(spark, folder, "raw_order_positions"))


def restated_shop_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Order days and shops whose figures all staged files together change."""
    tables = {"orders": "raw_orders", "order_positions": "raw_order_positions", "shops": "raw_shops"}
    raw = {t: read_raw(spark, folder, t) for t in tables.values()}
    stage = read_raw(spark, folder, "stage_files").where(F.col("entity").isin(*tables))
    _, records = parse_once(stage, f"{new_run_dir(spark, 'restated_shop_revenue')}/parsed")
    new = {t: typed_records(records.where(F.col("entity") == entity), raw[t].schema) for entity, t in tables.items()}
    return restatement.restated_shop_revenue(raw, new)


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """New and returning customers per ISO week, per shop and over all shops."""
    return marts.weekly_retention(_orders(spark, folder))
