"""Runnable jobs: each takes a Spark session and the folder of raw Parquet tables.

A job reads the raw tables it needs from ``folder`` (``raw_sales.parquet`` and
so on), applies the library's operators and returns a DataFrame. Most return
a lazy plan; some first run small jobs of their own while planning (a count,
quantile cut points, a checkpoint of a dimension-sized table). Jobs that write
(loads, exports, incremental tables, streams) do so under the shared
``spark.checkpoint.dir`` folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts import schemas
from retail_marts.operators import (
    analytics,
    approx,
    baskets,
    behaviour,
    builders,
    checks,
    identity,
    leading_products,
    metrics,
    names,
    predictive,
    quality,
    revenue_changes,
    scd2,
    sequences,
    staging,
    upkeep,
)
from retail_marts.plans import bucketed, incremental, quality_tables, reach, warehouse
from retail_marts.session import checkpoint_root, run_of, work_folder, written
from retail_marts.sources import raw as raw_source
from retail_marts.sources.raw import RawTables
from retail_marts.sources.sinks import parquet_export as export_tables
from retail_marts.sources.sinks import raw_table_replace as raw_replace
from retail_marts.sources.sinks import write_table
from retail_marts.streaming import customer_updates, sales_stream, visits


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


# ---- staging and metric models -------------------------------------------


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer staging model: every raw row in the declared columns."""
    return staging.stg_customers(_raw(spark, folder).customers)


def stg_stores(spark: SparkSession, folder: str) -> DataFrame:
    """The store staging model: every raw row in the declared columns."""
    return staging.stg_stores(_raw(spark, folder).stores)


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product staging model: every raw row in the declared columns."""
    return staging.stg_products(_raw(spark, folder).products)


def stg_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales staging model: every raw line in the declared columns."""
    return staging.stg_sales(_raw(spark, folder).sales)


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versions whose is_current is true; false and NULL flags are dropped."""
    return staging.current_rows(_raw(spark, folder).customers)


def customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: distinct transactions, money total and mean, first and last day."""
    return metrics.customer_sales(_raw(spark, folder).sales)


def store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: distinct transactions and customers, money total and mean, dates."""
    return metrics.store_sales(_raw(spark, folder).sales)


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: distinct transactions, customers and stores; units and revenue."""
    return metrics.product_sales(_raw(spark, folder).sales)


def customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value and purchase history of every current customer row."""
    raw = _raw(spark, folder)
    return metrics.customer_metrics(raw.sales, raw.customers)


def bucketed_customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the sales lines by customer, then builds customer_metrics from the stored table without moving a line."""
    raw = _raw(spark, folder)
    root = work_folder(spark, "sales_by_customer")
    stored = bucketed.store_by_customer(raw.sales, root, f"sales_by_customer_{os.path.basename(root)}", location_root=_warehouse_root(spark))
    return stored.customer_metrics(raw.customers)


def store_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, customer reach and trading dates of every current store row."""
    raw = _raw(spark, folder)
    return metrics.store_metrics(raw.sales, raw.stores)


def product_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, revenue and reach of every catalog product."""
    raw = _raw(spark, folder)
    return metrics.product_metrics(raw.sales, raw.products)


# ---- checks -----------------------------------------------------------------


def check_unique_email(spark: SparkSession, folder: str) -> DataFrame:
    """Emails shared by more than one customer_metrics row, with their number of rows."""
    return checks.check_unique(customer_metrics(spark, folder), "email")


def check_not_null_email(spark: SparkSession, folder: str) -> DataFrame:
    """The customer_metrics rows whose email is NULL."""
    return checks.check_not_null(customer_metrics(spark, folder), "email")


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per table, and rows with a true ``is_current`` for the history tables."""
    raw = _raw(spark, folder)
    return checks.table_counts({name: raw.table(name) for name in
                                ("raw_customers", "raw_stores", "raw_products", "raw_sales")})


# ---- sales analytics ---------------------------------------------------------


def daily_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per (store, day): lines, distinct baskets, units and revenue."""
    return analytics.daily_store_revenue(_raw(spark, folder).sales)


def store_rolling_7day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per (store, day): the day's revenue and the trailing seven calendar days' revenue and basket count."""
    return analytics.store_rolling_7day_revenue(_raw(spark, folder).sales)


def month_over_month_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per store and its change from the previous calendar month."""
    return analytics.month_over_month_store_growth(_raw(spark, folder).sales)


def basket_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: baskets, lines, lines per basket, mean basket amount, largest basket."""
    return analytics.basket_size_stats(_raw(spark, folder).sales)


def weekday_revenue_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and mean daily revenue by ISO weekday (1 Monday .. 7 Sunday)."""
    return analytics.weekday_revenue_profile(_raw(spark, folder).sales)


def monthly_category_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and baskets by month and category, with month subtotals and a grand total (a ROLLUP)."""
    raw = _raw(spark, folder)
    return analytics.monthly_category_revenue_rollup(raw.sales, raw.products)


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and returned per category and the return rate."""
    raw = _raw(spark, folder)
    return analytics.return_rate_by_category(raw.sales, raw.products)


def discount_depth_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """How far below list price each category sold by month, and its deepest discount."""
    raw = _raw(spark, folder)
    return analytics.discount_depth_monthly(raw.sales, raw.products)


def returns_matched_to_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Every returned line with the customer's latest purchase of that product on an earlier day."""
    return analytics.returns_matched_to_purchases(_raw(spark, folder).sales)


def metrics_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What separates the revenue of each metric model from that of the sales fact."""
    raw = _raw(spark, folder)
    return revenue_changes.metrics_reconciliation(raw.sales, raw.customers, raw.stores, raw.products)


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's revenue change from the third to the fourth quarter, by volume, price and assortment."""
    raw = _raw(spark, folder)
    return revenue_changes.revenue_bridge(raw.sales, raw.products)


def tier_change_spend(spark: SparkSession, folder: str) -> DataFrame:
    """What customers spent in the 90 days before and after their tier changed."""
    raw = _raw(spark, folder)
    return revenue_changes.tier_change_spend(raw.sales, raw.customers)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` highest-revenue products of each category, ties included."""
    raw = _raw(spark, folder)
    return analytics.top_products_per_category(raw.sales, raw.products)


def product_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog product's revenue, dense revenue rank and share of catalog revenue."""
    raw = _raw(spark, folder)
    return analytics.product_revenue_rank(raw.sales, raw.products)


def customer_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per (customer, category): revenue and its share of the customer's catalog spend."""
    raw = _raw(spark, folder)
    return analytics.customer_category_mix(raw.sales, raw.products)


def store_type_location_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, baskets and stores over every grouping of current store type and location (a CUBE),
    including subtotals and the grand total."""
    raw = _raw(spark, folder)
    return analytics.store_type_location_cube(raw.sales, raw.stores)


def store_location_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each current store's revenue, its location's revenue and its share of it."""
    raw = _raw(spark, folder)
    return analytics.store_location_share(raw.sales, raw.stores)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 (5 best) for every buying customer."""
    checkpoint_root(spark)
    return analytics.customer_rfm_scores(_raw(spark, folder).sales)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-purchase-month cohort active k months later."""
    return analytics.customer_cohort_retention(_raw(spark, folder).sales)


def new_vs_returning_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: first-time and returning customers and the revenue of each."""
    return analytics.new_vs_returning_monthly(_raw(spark, folder).sales)


def customer_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per repeat customer: purchase days, mean and largest gap, last purchase day."""
    return analytics.customer_purchase_gaps(_raw(spark, folder).sales)


def running_customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per (customer, day): the day's spend and the customer's spend to date."""
    return analytics.running_customer_value(_raw(spark, folder).sales)


def customer_first_store(spark: SparkSession, folder: str) -> DataFrame:
    """The store, day and basket of each customer's first recorded purchase line."""
    return analytics.customer_first_store(_raw(spark, folder).sales)


def pareto_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest customers whose revenue reaches ``share`` of all customer revenue."""
    return analytics.pareto_customers(_raw(spark, folder).sales)


def repeat_purchase_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, the share of new customers who haven't bought again after so many days."""
    return behaviour.repeat_purchase_curves(_raw(spark, folder).sales)


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each product's weekly units respond to its price."""
    return behaviour.price_elasticity(_raw(spark, folder).sales)


def revenue_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, the periods in which its usual daily revenue stayed at one level."""
    return behaviour.revenue_level_shifts(_raw(spark, folder).sales)


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Products that at least one in a hundred customers took up in the same order."""
    return sequences.purchase_sequences(_raw(spark, folder).sales)


def core_assortment(spark: SparkSession, folder: str) -> DataFrame:
    """The few products that between them take part in 80 percent of all baskets."""
    return leading_products.core_assortment(_raw(spark, folder).sales)


def product_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How much each product leads customers on to further purchases."""
    return leading_products.product_influence(_raw(spark, folder).sales)


def store_reach_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Stores daily customer sketches; tells each store's reach by month, quarter and year from them."""
    return reach.store_reach_by_period(_raw(spark, folder).sales)


# ---- data quality --------------------------------------------------------------


def sales_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the deduplicated lines as a table and returns it as read back."""
    path = os.path.join(work_folder(spark, "sales_dedup"), "clean_sales")
    return quality_tables.write_deduplicated_sales(_raw(spark, folder).sales, path)


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Writes clean and quarantined lines; returns the quarantined ones."""
    checkpoint_root(spark)
    raw = _raw(spark, folder)
    path = os.path.join(work_folder(spark, "sales_quarantine"), "routed_sales")
    _, quarantined = quality_tables.write_quarantine(
        raw.sales, raw.customers, raw.stores, raw.products, path
    )
    return quarantined


def trusted_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Writes valid lines with the attributes in force at sale, the invalid ones, and monthly totals; returns the totals."""
    raw = _raw(spark, folder)
    root = work_folder(spark, "trusted_sales_mart")
    return quality_tables.write_trusted_sales(raw.sales, raw.customers, raw.stores, raw.products, root)[0]


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per foreign key of the fact: NULL, unknown and retired lines, unknown ids."""
    raw = _raw(spark, folder)
    return quality.orphan_key_report(raw.sales, raw.customers, raw.stores, raw.products)


def amount_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose amount differs from unit price times quantity, rounded to cents, by more than
    half a cent."""
    return quality.amount_consistency_check(_raw(spark, folder).sales)


def price_deviation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines priced below ``low`` times list price (rounded to cents) or above list price."""
    raw = _raw(spark, folder)
    return quality.price_deviation_audit(raw.sales, raw.products)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading day: lines, lines that arrived more than ``late_hours`` after the day began
    (UTC), their share, and the longest delay in hours."""
    return quality.late_arrival_report(_raw(spark, folder).sales)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per (table, column): rows, NULLs and exact distinct non-NULL values."""
    raw = _raw(spark, folder)
    return quality.column_profile({name: raw.table(name) for name in quality.PROFILED_TABLES})


def email_normalized_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses shared by several current customers once case and surrounding white space are ignored."""
    return quality.email_normalized_duplicates(_raw(spark, folder).customers)


def customers_without_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers with no sales line, with their earliest signup date."""
    raw = _raw(spark, folder)
    return quality.customers_without_purchases(raw.customers, raw.sales)


def products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog products that no sales line refers to."""
    raw = _raw(spark, folder)
    return quality.products_never_sold(raw.products, raw.sales)


# ---- warehouse build ------------------------------------------------------------


def _warehouse_root(spark: SparkSession) -> str:
    return os.path.join(checkpoint_root(spark), "retail_marts", "warehouse")


def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the raw files into catalog tables raw.*; reports rows and current rows."""
    return warehouse.load_raw_tables(spark, folder, _warehouse_root(spark))


def publish_models(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the raw tables from ``folder``, then publishes the seven views."""
    root = _warehouse_root(spark)
    warehouse.load_raw_tables(spark, folder, root)
    return warehouse.publish_models(spark, location_root=root)


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the raw tables from ``folder``, publishes the views and runs the checks."""
    root = _warehouse_root(spark)
    warehouse.load_raw_tables(spark, folder, root)
    return warehouse.warehouse_refresh(spark, location_root=root)


def parquet_export(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the four raw tables, conformed to their schemas, to a fresh folder."""
    raw = _raw(spark, folder)
    out = work_folder(spark, "parquet_export")
    return export_tables({name: raw.typed(name) for name in schemas.RAW_TABLES}, out)


# ---- type 2 history ---------------------------------------------------------------


def current_customers_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one current row per customer id; customers without one are left out."""
    return scd2.current_customers_dedup(_raw(spark, folder).customers)


def customer_dimension_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versions in force on 2024-06-30 by their validity ranges."""
    return scd2.customer_dimension_as_of(_raw(spark, folder).customers)


def point_in_time_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales line with the customer tier and store type in force on its sale date."""
    checkpoint_root(spark)
    raw = _raw(spark, folder)
    return scd2.point_in_time_sales(raw.sales, raw.customers, raw.stores)


def tier_revenue_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly lines, baskets and revenue by the tier customers held when they bought."""
    checkpoint_root(spark)
    raw = _raw(spark, folder)
    return scd2.tier_revenue_at_sale(raw.sales, raw.customers)


def customer_tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of consecutive tier changes in each customer's history."""
    return scd2.customer_tier_transitions(_raw(spark, folder).customers)


def store_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: versions, type and location changes, first start, current rows."""
    return scd2.store_change_history(_raw(spark, folder).stores)


def scd2_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (table, entity, defect) in the customer and store histories."""
    raw = _raw(spark, folder)
    return scd2.scd2_integrity_check(raw.customers, raw.stores)


def latest_customer_update(spark: SparkSession, folder: str) -> DataFrame:
    """The latest change per customer; arrival order does not matter."""
    return scd2.latest_customer_update(_raw(spark, folder).customer_updates)


def scd2_customer_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the change feed into the customer history and stores the result as a
    new version of table ``warehouse.customers_history``; returns that version."""
    raw = _raw(spark, folder)
    merged = scd2.scd2_customer_merge(raw.customers, raw.customer_updates)
    raw_replace(merged, "customers_history", _warehouse_root(spark), "warehouse")
    return spark.table("warehouse.customers_history")


# ---- streams and incremental tables -----------------------------------------------


def scd2_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the customer history with at most one version in force on any day, and returns it."""
    return written(upkeep.scd2_history_repair(_raw(spark, folder).customers), "scd2_history_repair")


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the customer history and the change feed without the personal data of deleted
    customers; returns the history."""
    raw = _raw(spark, folder)
    root = work_folder(spark, "customer_erasure")
    history, feed = upkeep.customer_erasure(raw.customers, raw.customer_updates)
    write_table(feed, os.path.join(root, "customer_updates"))
    return write_table(history, os.path.join(root, "customers"))


def streaming_sales_ingest(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streams the sales file into a clean table, dropping re-deliveries; returns the table."""
    root = work_folder(spark, "streaming_sales_ingest", run or run_of(folder))
    table = os.path.join(root, "clean_sales")
    stream = sales_stream.read_sales_stream(spark, os.path.join(folder, "raw_sales.parquet"))
    sales_stream.start_sales_ingest(stream, table, os.path.join(root, "checkpoint")).awaitTermination()
    return sales_stream.read_clean_sales(spark, table)


def streaming_store_daily_revenue(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streams the sales file into live store-day revenue; returns every store-day's total."""
    root = work_folder(spark, "streaming_store_daily_revenue", run or run_of(folder))
    job = sales_stream.StoreDailyRevenue(spark, root)
    stream = sales_stream.read_sales_stream(spark, os.path.join(folder, "raw_sales.parquet"))
    sales_stream.start_store_daily_revenue(stream, job, os.path.join(root, "checkpoint")).awaitTermination()
    return job.result()


def streaming_customer_updates_merge(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streams the change feed into the customer history; returns the final history."""
    root = work_folder(spark, "streaming_customer_updates_merge", run or run_of(folder))
    job = customer_updates.CustomerHistoryMerge(spark, _raw(spark, folder).customers, os.path.join(root, "state"))
    stream = customer_updates.read_updates_stream(spark, os.path.join(folder, "raw_customer_updates.parquet"))
    customer_updates.start_customer_history_merge(stream, job, os.path.join(root, "checkpoint")).awaitTermination()
    return job.result()


def visit_sessions(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streams the events into visits that end after 30 quiet minutes; returns all visits."""
    root = work_folder(spark, "visit_sessions", run or run_of(folder))
    visits.start_visits(visits.read_events_stream(spark, os.path.join(folder, "events.parquet")), root).awaitTermination()
    return visits.read_visits(spark, root)


def incremental_customer_metrics(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Maintains customer_metrics month of arrivals by month; returns the final table."""
    raw = _raw(spark, folder)
    job = incremental.IncrementalCustomerMetrics(spark, work_folder(spark, "customer_totals_by_batch", run or run_of(folder)), raw.customers)
    job.run(raw.sales, incremental.batch_bounds(raw.sales, "month"))
    return job.result()


def incremental_daily_revenue_upsert(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Merges each month of arrivals into store-by-day revenue; returns the final table."""
    raw = _raw(spark, folder)
    job = incremental.IncrementalDailyRevenue(spark, work_folder(spark, "incremental_daily_revenue_upsert", run or run_of(folder)))
    job.run(raw.sales, incremental.batch_bounds(raw.sales, "month"))
    return job.result()


def late_sales_backfill(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Stores the sales lines of 2024 by sale month, adds those that arrived later, and reports how each month changed."""
    sales = _raw(spark, folder).sales
    job = incremental.MonthlySales(spark, work_folder(spark, "late_sales_backfill", run or run_of(folder)))
    cut_off = int(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    newest = sales.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    job.run(sales, [cut_off] if newest is None else [cut_off, newest + 1])
    return incremental.months_changed(job.result(), cut_off)


# ---- builders and pricing ----------------------------------------------------------


def price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Fails, as it should, when any line's product is missing from the catalog."""
    raw = _raw(spark, folder)
    return builders.price_lookup(raw.sales, raw.products)


def price_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Re-price lines: unit price is list price times a drawn factor in [0.9, 1.0], rounded to
    cents; amount is that unit price times quantity, rounded to cents. Lines without quantity or
    without a priced catalog product are left out."""
    raw = _raw(spark, folder)
    return builders.price_sales(quality.numbered_copies(raw.sales), raw.products)


def assign_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Give each sales line a customer drawn uniformly from the current customers."""
    raw = _raw(spark, folder)
    return builders.assign_foreign_keys(quality.numbered_copies(raw.sales), raw.customers)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """A type 2 customer dimension built from the people in ``customers``."""
    return builders.customer_history(_raw(spark, folder).customers)


def store_history(spark: SparkSession, folder: str) -> DataFrame:
    """A type 2 store dimension built from the current attributes in ``stores``."""
    return builders.store_history(_raw(spark, folder).stores)


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Number catalog rows 1..n by ascending list price (NULL last), then by the original id;
    names, categories and prices are copied."""
    return builders.product_catalog(_raw(spark, folder).products)


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """As many generated sales as raw_sales has lines, over the raw dimensions."""
    raw = _raw(spark, folder)
    return builders.sales_fact(raw.customers, raw.stores, raw.products, raw.sales.count())


# ---- baskets, sketches, samples and identities ----------------------------------------


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Support, confidence both ways and lift of product pairs sharing at least ``min_baskets`` baskets."""
    return baskets.product_pair_affinity(_raw(spark, folder).sales)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every product set in at least ``max(2, ceil(share * N))`` of the N baskets."""
    return baskets.frequent_itemsets(_raw(spark, folder).sales)


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules X -> y over the frequent itemsets with confidence at least ``min_confidence``."""
    return baskets.association_rules(_raw(spark, folder).sales)


def approx_store_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: exact lines and an estimate of distinct customers (HyperLogLog++)."""
    return approx.approx_store_reach(_raw(spark, folder).sales)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: exact line count and approximate median and 90th percentile amount (rank error
    at most ``n / accuracy``)."""
    raw = _raw(spark, folder)
    return approx.approx_amount_quantiles(raw.sales, raw.products)


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with at least ``share`` of all lines that name a product."""
    return approx.heavy_hitter_products(_raw(spark, folder).sales)


def stratified_sales_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each line that has a store with probability ``fraction``, decided by a hash of the seed
    and the line itself, so each store is sampled at the same rate and the sample does not depend
    on partitioning."""
    return approx.stratified_sales_sample(quality.numbered_copies(_raw(spark, folder).sales))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Ids in clusters of two or more: cluster_id is the least id of the cluster."""
    checkpoint_root(spark)
    return identity.customer_identity_clusters(_raw(spark, folder).customers)


def misspelled_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of customer ids with one signup date whose names differ by one or two typing errors."""
    return names.misspelled_customers(_raw(spark, folder).customers)


# ---- predictive jobs ------------------------------------------------------------------


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """k-means segments of buying customers on log recency, frequency and spend."""
    raw = _raw(spark, folder)
    return predictive.customer_segments(raw.sales, raw.customers)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ``k`` catalog products per buying customer that the customer has not bought yet:
    the best sellers of the categories that the customer buys most."""
    raw = _raw(spark, folder)
    return predictive.product_recommendations(raw.sales, raw.products)


def weekly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's units sold per (product, store): its share of the year's units at the level of the last four weeks."""
    return predictive.weekly_demand_forecast(_raw(spark, folder).sales)


def demand_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The demand forecast tested on each of the last twelve weeks, beside a plain average."""
    return predictive.demand_forecast_backtest(_raw(spark, folder).sales)


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each current customer does not buy again, from a logistic regression
    trained on which earlier buyers stopped buying."""
    raw = _raw(spark, folder)
    return predictive.churn_propensity(raw.sales, raw.customers)


def clv_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Each current customer's expected spend over the next ``horizon_days``, from gradient-boosted
    trees trained on how earlier features predicted the spend of the following ``horizon_days``."""
    raw = _raw(spark, folder)
    return predictive.clv_prediction(raw.sales, raw.customers)


# ---- raw-layer operators on their own ---------------------------------------------------


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The sales lines as stored, with the schema kept in the file."""
    return raw_source.parquet_scan(spark, raw_source.table_path(folder, "raw_sales"))


def typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """The sales lines conformed to the declared sales schema by column name."""
    return _raw(spark, folder).typed("raw_sales")


def raw_table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces catalog table raw.raw_sales with the conformed sales file; returns the table."""
    raw_replace(_raw(spark, folder).typed("raw_sales"), "raw_sales", _warehouse_root(spark), "raw")
    return spark.table("raw.raw_sales")


def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the raw tables, then reads raw.raw_customers by its catalog name."""
    warehouse.load_raw_tables(spark, folder, _warehouse_root(spark))
    return raw_source.source_scan(spark, "raw_customers")
