"""Sales analytics over the fact, with the catalog and store dimension where needed.

Design rules followed throughout:

* Aggregate the fact as early as the measure allows (per basket, per day, per
  product) and join dimensions to those smaller results. Only measures that
  need line-level detail after the join (distinct baskets per category) join
  the lines themselves.
* Distinct counts are exact. Spark plans them as a partial aggregate keyed by
  (group, distinct column), which spreads a hot group (the online flagship
  store carries a tenth of all lines) over many tasks.
* Windows are partitioned by an entity (customer, store) whose rows have
  already been reduced to days or months, so no window partition grows with
  the number of lines. Orderings over a whole table use
  ``retail_marts.operators.ordering``.
* Money is summed exactly as decimals (``retail_marts.functions.money``).
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.functions.dates import iso_weekday, month_start, months_between_starts
from retail_marts.functions.money import cents, cents_sum, from_cents, money_sum, money_total
from retail_marts.operators.ordering import dense_rank_all, quantile_bucket, running_totals
from retail_marts.operators.scd2 import latest_current_attributes
from retail_marts.session import written
from retail_marts.sources.raw import nonnull

AS_OF = dt.date(2024, 12, 31)


def _cents(c: str = "amount") -> Column:
    """Exact sum of money in whole cents, kept as an integer for further arithmetic."""
    return cents_sum(c)


def _or_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("long"))


def _money(c: str | Column) -> Column:
    """A cents total as a money double."""
    return from_cents(c)


# ---- per store and day ---------------------------------------------------


def daily_store_revenue(sales: DataFrame) -> DataFrame:
    """Per (store, day): lines, distinct baskets, units and revenue."""
    return (
        sales.where(nonnull("store_id", "sale_date"))
        .groupBy("store_id", "sale_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("transaction_id").alias("transactions"),
            F.coalesce(F.sum("quantity"), F.lit(0).cast("long")).alias("units"),
            money_total("amount").alias("revenue"),
        )
    )


DAILY_STORE_REVENUE_SQL = """
SELECT store_id, sale_date, count(*) AS lines,
       count(DISTINCT transaction_id) AS transactions,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount::DECIMAL(18,2))::DOUBLE, 0.0) AS revenue
FROM raw_sales
WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY store_id, sale_date
"""


def store_rolling_7day_revenue(sales: DataFrame) -> DataFrame:
    """Per (store, day): the day's revenue and the trailing seven calendar days'
    revenue and basket count."""
    daily = (
        sales.where(nonnull("store_id", "sale_date"))
        .groupBy("store_id", "sale_date")
        .agg(_or_zero(_cents()).alias("_rev"), F.count_distinct("transaction_id").alias("_tx"))
    )
    week = Window.partitionBy("store_id").orderBy(F.unix_date("sale_date")).rangeBetween(-6, 0)
    return daily.select(
        "store_id",
        "sale_date",
        _money("_rev").alias("revenue"),
        _money(F.sum("_rev").over(week)).alias("rolling_revenue"),
        F.sum("_tx").over(week).cast("long").alias("rolling_transactions"),
    )


STORE_ROLLING_7DAY_REVENUE_SQL = """
WITH d AS (
    SELECT store_id, sale_date, coalesce(sum(amount::DECIMAL(18,2)), 0) AS rev,
           count(DISTINCT transaction_id) AS tx
    FROM raw_sales WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY store_id, sale_date
)
SELECT store_id, sale_date, rev::DOUBLE AS revenue,
       (sum(rev) OVER w)::DOUBLE AS rolling_revenue,
       (sum(tx) OVER w)::BIGINT AS rolling_transactions
FROM d
WINDOW w AS (PARTITION BY store_id ORDER BY sale_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def month_over_month_store_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue per store and its change from the previous calendar month."""
    monthly = (
        sales.where(nonnull("store_id", "sale_date"))
        .groupBy("store_id", month_start("sale_date").alias("sale_month"))
        .agg(_or_zero(_cents()).alias("_rev"))
    )
    w = Window.partitionBy("store_id").orderBy("sale_month")
    prev = F.when(
        F.add_months(F.lag("sale_month").over(w), 1) == F.col("sale_month"), F.lag("_rev").over(w)
    )
    return monthly.select("store_id", "sale_month", "_rev", prev.alias("_prev")).select(
        "store_id",
        "sale_month",
        _money("_rev").alias("revenue"),
        _money("_prev").alias("prev_revenue"),
        F.try_divide(_money(F.col("_rev") - F.col("_prev")), _money("_prev")).alias("growth"),
    )


MONTH_OVER_MONTH_STORE_GROWTH_SQL = """
WITH m AS (
    SELECT store_id, date_trunc('month', sale_date)::DATE AS sale_month,
           coalesce(sum(amount::DECIMAL(18,2)), 0) AS rev
    FROM raw_sales WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT a.store_id, a.sale_month, a.rev::DOUBLE AS revenue, p.rev::DOUBLE AS prev_revenue,
       (a.rev - p.rev)::DOUBLE / nullif(p.rev::DOUBLE, 0) AS growth
FROM m a LEFT JOIN m p
  ON a.store_id = p.store_id AND p.sale_month = (a.sale_month - INTERVAL 1 MONTH)::DATE
"""


def basket_size_stats(sales: DataFrame) -> DataFrame:
    """Per store: baskets, lines, lines per basket, mean basket amount, largest basket."""
    baskets = (
        sales.where(F.col("store_id").isNotNull())
        .groupBy("store_id", "transaction_id")
        .agg(F.count(F.lit(1)).alias("_lines"), _cents().alias("_amt"))
    )
    return (
        baskets.groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("baskets"),
            F.sum("_lines").alias("lines"),
            _money(_or_zero(F.sum("_amt"))).alias("_amount"),
            F.max("_lines").alias("max_basket_lines"),
        )
        .select(
            "store_id",
            "baskets",
            "lines",
            (F.col("lines") / F.col("baskets")).alias("avg_lines_per_basket"),
            (F.col("_amount") / F.col("baskets")).alias("avg_basket_amount"),
            "max_basket_lines",
        )
    )


BASKET_SIZE_STATS_SQL = """
WITH b AS (
    SELECT store_id, transaction_id, count(*) AS n, sum(amount::DECIMAL(18,2)) AS amt
    FROM raw_sales WHERE store_id IS NOT NULL GROUP BY ALL
)
SELECT store_id, count(*) AS baskets, sum(n)::BIGINT AS lines,
       sum(n) / count(*) AS avg_lines_per_basket,
       coalesce(sum(amt), 0)::DOUBLE / count(*) AS avg_basket_amount,
       max(n) AS max_basket_lines
FROM b GROUP BY store_id
"""


# ---- calendar profiles -----------------------------------------------------


def weekday_revenue_profile(sales: DataFrame) -> DataFrame:
    """Revenue and mean daily revenue by ISO weekday (1 Monday .. 7 Sunday)."""
    daily = (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(F.count(F.lit(1)).alias("_lines"), _cents().alias("_rev"))
    )
    return (
        daily.groupBy(iso_weekday("sale_date").cast("int").alias("weekday"))
        .agg(
            F.sum("_lines").alias("lines"),
            _money(_or_zero(F.sum("_rev"))).alias("revenue"),
            F.count(F.lit(1)).alias("trading_days"),
        )
        .withColumn("avg_daily_revenue", F.col("revenue") / F.col("trading_days"))
    )


WEEKDAY_REVENUE_PROFILE_SQL = """
SELECT isodow(sale_date)::INTEGER AS weekday, count(*) AS lines,
       coalesce(sum(amount::DECIMAL(18,2)), 0)::DOUBLE AS revenue,
       count(DISTINCT sale_date) AS trading_days,
       coalesce(sum(amount::DECIMAL(18,2)), 0)::DOUBLE / count(DISTINCT sale_date) AS avg_daily_revenue
FROM raw_sales WHERE sale_date IS NOT NULL
GROUP BY 1
"""


# ---- categories and products -------------------------------------------------


def _catalog_lines(sales: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    """Sales lines whose product is in the catalog, with its category."""
    return sales.select("product_id", *cols).join(products.select("product_id", "category"), "product_id")


def _by_levels(lines: DataFrame, dims: list[str], levels: list[list[str]], measures: list[Column]) -> DataFrame:
    """The measures of the lines grouped by the columns of each level, with ``_<column>_rolled`` for those summed over.

    Each level is an aggregate of its own. A ROLLUP or CUBE with a distinct count makes a copy
    of every line for each level, and a task would hold them all at once.
    """
    def one(kept: list[str]) -> DataFrame:
        rolled = [F.lit(d not in kept).alias(f"_{d}_rolled") for d in dims]
        totals = lines.groupBy(*kept, *rolled).agg(*measures)
        return totals.withColumns({d: F.lit(None).cast(lines.schema[d].dataType) for d in dims if d not in kept})

    return reduce(DataFrame.unionByName, map(one, levels))


def monthly_category_revenue_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and baskets by month and category, with month subtotals and a
    grand total (a ROLLUP)."""
    lines = _catalog_lines(sales, products, "sale_date", "amount", "quantity", "transaction_id")
    lines = lines.withColumn("sale_month", month_start("sale_date"))
    level = F.when(F.col("_sale_month_rolled"), "total").when(F.col("_category_rolled"), "month").otherwise("month_category")
    measures = [
        money_total("amount").alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0).cast("long")).alias("units"),
        F.count_distinct("transaction_id").alias("transactions"),
    ]
    dims = ["sale_month", "category"]
    return _by_levels(lines, dims, [dims, dims[:1], []], measures).select(
        level.alias("level"), "sale_month", "category", "revenue", "units", "transactions"
    )


MONTHLY_CATEGORY_REVENUE_ROLLUP_SQL = """
SELECT CASE GROUPING(sale_month, category) WHEN 0 THEN 'month_category'
            WHEN 1 THEN 'month' ELSE 'total' END AS level,
       sale_month, category,
       coalesce(sum(amount::DECIMAL(18,2))::DOUBLE, 0.0) AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT transaction_id) AS transactions
FROM (
    SELECT date_trunc('month', s.sale_date)::DATE AS sale_month, p.category,
           s.amount, s.quantity, s.transaction_id
    FROM raw_sales s JOIN raw_products p ON s.product_id = p.product_id
) GROUP BY ROLLUP (sale_month, category)
"""


def return_rate_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and returned per category and the return rate."""
    q = F.col("quantity")
    per_product = sales.groupBy("product_id").agg(
        F.sum(F.when(q > 0, q)).alias("_sold"), F.sum(F.when(q < 0, -q)).alias("_ret")
    )
    zero = F.lit(0).cast("long")
    return (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.coalesce(F.sum("_sold"), zero).alias("sold_units"),
            F.coalesce(F.sum("_ret"), zero).alias("returned_units"),
        )
        .withColumn("return_rate", F.try_divide(F.col("returned_units").cast("double"), F.col("sold_units").cast("double")))
    )


RETURN_RATE_BY_CATEGORY_SQL = """
SELECT p.category,
       coalesce(sum(CASE WHEN s.quantity > 0 THEN s.quantity END), 0)::BIGINT AS sold_units,
       coalesce(sum(CASE WHEN s.quantity < 0 THEN -s.quantity END), 0)::BIGINT AS returned_units,
       coalesce(sum(CASE WHEN s.quantity < 0 THEN -s.quantity END), 0)::DOUBLE
         / nullif(coalesce(sum(CASE WHEN s.quantity > 0 THEN s.quantity END), 0), 0)::DOUBLE
         AS return_rate
FROM raw_sales s JOIN raw_products p ON s.product_id = p.product_id
GROUP BY p.category
"""


def top_products_per_category(sales: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products of each category, ties included.

    The rank filter lets Spark cut each task's rows to the top ``k`` per
    category before the shuffle (a window group limit).
    """
    revenue = (
        sales.where(F.col("amount").isNotNull())
        .groupBy("product_id")
        .agg(money_sum("amount").alias("revenue"))
    )
    ranked = revenue.join(products.select("product_id", "product_name", "category"), "product_id")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc())
    return (
        ranked.withColumn("revenue_rank", F.rank().over(w))
        .where(F.col("revenue_rank") <= k)
        .select("category", "product_id", "product_name", "revenue", "revenue_rank")
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH r AS (
    SELECT product_id, sum(amount::DECIMAL(18,2))::DOUBLE AS revenue
    FROM raw_sales WHERE amount IS NOT NULL GROUP BY product_id
), j AS (
    SELECT p.category, p.product_id, p.product_name, r.revenue,
           rank() OVER (PARTITION BY p.category ORDER BY r.revenue DESC)::INTEGER AS revenue_rank
    FROM r JOIN raw_products p ON r.product_id = p.product_id
)
SELECT * FROM j WHERE revenue_rank <= 3
"""


def product_revenue_rank(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every catalog product's revenue, dense revenue rank and share of catalog revenue."""
    revenue = sales.groupBy("product_id").agg(_cents().alias("_rev"))
    catalog = written(
        products.select("product_id")
        .join(revenue, "product_id", "left")
        .select("product_id", _or_zero(F.col("_rev")).alias("_rev")),
        "product_revenue",
    )
    total = catalog.agg(F.sum("_rev")).first()[0] or 0
    with_revenue = catalog.select("product_id", _money("_rev").alias("revenue"))
    ranked = dense_rank_all(with_revenue, "revenue", "revenue_rank", descending=True)
    share = F.try_divide(F.col("revenue"), _money(F.lit(total))) if total != 0 else F.lit(None)
    return ranked.select(
        "product_id",
        "revenue",
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
        share.cast("double").alias("revenue_share"),
    )


PRODUCT_REVENUE_RANK_SQL = """
WITH r AS (
    SELECT p.product_id, coalesce(sum(s.amount::DECIMAL(18,2)), 0) AS rev
    FROM raw_products p LEFT JOIN raw_sales s ON s.product_id = p.product_id
    GROUP BY p.product_id
)
SELECT product_id, rev::DOUBLE AS revenue,
       dense_rank() OVER (ORDER BY rev::DOUBLE DESC)::INTEGER AS revenue_rank,
       rev::DOUBLE / nullif((sum(rev) OVER ())::DOUBLE, 0) AS revenue_share
FROM r
"""


def customer_category_mix(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per (customer, category): revenue and its share of the customer's catalog spend."""
    per_product = (
        sales.where(nonnull("customer_id", "product_id"))
        .groupBy("customer_id", "product_id")
        .agg(_cents().alias("_rev"))
    )
    per_category = (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("customer_id", "category")
        .agg(_or_zero(F.sum("_rev")).alias("_rev"))
    )
    customer_total = F.sum("_rev").over(Window.partitionBy("customer_id"))
    return per_category.select(
        "customer_id",
        "category",
        _money("_rev").alias("revenue"),
        F.try_divide(_money("_rev"), _money(customer_total)).alias("share"),
    )


CUSTOMER_CATEGORY_MIX_SQL = """
WITH c AS (
    SELECT s.customer_id, p.category, coalesce(sum(s.amount::DECIMAL(18,2)), 0) AS rev
    FROM raw_sales s JOIN raw_products p ON s.product_id = p.product_id
    WHERE s.customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, category, rev::DOUBLE AS revenue,
       rev::DOUBLE / nullif((sum(rev) OVER (PARTITION BY customer_id))::DOUBLE, 0) AS share
FROM c
"""


# ---- stores ----------------------------------------------------------------


def store_type_location_cube(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, baskets and stores over every grouping of current store type and
    location (a CUBE), including subtotals and the grand total.

    Each store has one type and location, so the store counts come from a cube
    over the stores alone; only revenue and distinct baskets need the sales lines.
    """
    attrs = latest_current_attributes(stores, "store_id", ["store_type", "location"], [])
    lines = sales.select("store_id", "transaction_id", "amount").join(attrs, "store_id")
    selling = attrs.join(sales.select("store_id").distinct(), "store_id", "left_semi")
    dims = ["store_type", "location"]
    flags = [(F.grouping("store_type") == 1).alias("type_rolled"), (F.grouping("location") == 1).alias("location_rolled")]
    measures = [money_total("amount").alias("revenue"), F.count_distinct("transaction_id").alias("transactions")]
    money = _by_levels(lines, dims, [dims, dims[:1], dims[1:], []], measures).withColumnsRenamed(
        {"_store_type_rolled": "type_rolled", "_location_rolled": "location_rolled"}
    )
    counted = selling.cube(*dims).agg(
        F.count(F.lit(1)).alias("stores"), *flags
    )
    keys = ["type_rolled", "location_rolled"]
    cond = [money[k] == counted[k] for k in keys] + [money[d].eqNullSafe(counted[d]) for d in dims]
    return money.join(counted, cond).select(
        money["store_type"], money["location"], money["type_rolled"], money["location_rolled"],
        "revenue", "transactions", "stores",
    )


STORE_TYPE_LOCATION_CUBE_SQL = """
WITH cur AS (
    SELECT store_id, store_type, location,
           row_number() OVER (PARTITION BY store_id ORDER BY valid_from DESC,
               store_type DESC NULLS LAST, location DESC NULLS LAST) AS rn
    FROM raw_stores WHERE is_current
), b AS (
    SELECT s.store_id, s.transaction_id, s.amount, c.store_type, c.location
    FROM raw_sales s JOIN cur c ON s.store_id = c.store_id AND c.rn = 1
)
SELECT store_type, location,
       GROUPING(store_type) = 1 AS type_rolled, GROUPING(location) = 1 AS location_rolled,
       coalesce(sum(amount::DECIMAL(18,2)), 0)::DOUBLE AS revenue,
       count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT store_id) AS stores
FROM b GROUP BY CUBE (store_type, location)
"""


def store_location_share(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Each current store's revenue, its location's revenue and its share of it."""
    attrs = latest_current_attributes(stores, "store_id", ["location"], [])
    revenue = sales.groupBy("store_id").agg(_cents().alias("_rev"))
    per_store = written(
        attrs.join(revenue, "store_id", "left").select("store_id", "location", _or_zero(F.col("_rev")).alias("_rev")), "store_revenue"
    )
    totals = per_store.groupBy(F.col("location").alias("_location")).agg(F.sum("_rev").alias("_total"))
    return per_store.join(totals, F.col("location").eqNullSafe(F.col("_location"))).select(
        "store_id",
        "location",
        _money("_rev").alias("revenue"),
        _money("_total").alias("location_revenue"),
    ).withColumn("share", F.try_divide(F.col("revenue"), F.col("location_revenue")))


STORE_LOCATION_SHARE_SQL = """
WITH cur AS (
    SELECT store_id, location,
           row_number() OVER (PARTITION BY store_id ORDER BY valid_from DESC,
                              location DESC NULLS LAST) AS rn
    FROM raw_stores WHERE is_current
), r AS (
    SELECT store_id, sum(amount::DECIMAL(18,2)) AS rev FROM raw_sales GROUP BY store_id
), j AS (
    SELECT c.store_id, c.location, coalesce(r.rev, 0) AS rev
    FROM cur c LEFT JOIN r ON c.store_id = r.store_id WHERE c.rn = 1
)
SELECT store_id, location, rev::DOUBLE AS revenue,
       (sum(rev) OVER (PARTITION BY location))::DOUBLE AS location_revenue,
       rev::DOUBLE / nullif((sum(rev) OVER (PARTITION BY location))::DOUBLE, 0) AS share
FROM j
"""


# ---- customers ---------------------------------------------------------------


def _buyer_lines(sales: DataFrame) -> DataFrame:
    return sales.where(nonnull("customer_id", "sale_date"))


def customer_rfm_scores(sales: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 (5 best) for every buying customer.

    A score is ``1 + floor(5 * (r - 1) / n)`` where ``r - 1`` counts the
    customers strictly worse on that measure; ties share a score. The
    per-customer measures are checkpointed once, then each score is a
    comparison with that measure's four exact cut points.
    """
    base = (
        _buyer_lines(sales)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("sale_date")).alias("recency_days"),
            F.count_distinct("transaction_id").alias("frequency"),
            money_total("amount").alias("monetary"),
        )
        .checkpoint()
    )
    n = base.count()
    r = quantile_bucket(base, "recency_days", 5, n, higher_is_better=False)
    f = quantile_bucket(base, "frequency", 5, n)
    m = quantile_bucket(base, "monetary", 5, n)
    out = base.select(
        "customer_id", "recency_days", "frequency", "monetary",
        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"),
    )
    return out.withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


CUSTOMER_RFM_SCORES_SQL = """
WITH b AS (
    SELECT customer_id, (DATE '2024-12-31' - max(sale_date))::INTEGER AS recency_days,
           count(DISTINCT transaction_id) AS frequency,
           coalesce(sum(amount::DECIMAL(18,2))::DOUBLE, 0.0) AS monetary
    FROM raw_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY customer_id
), n AS (SELECT count(*) AS n FROM b), s AS (
    SELECT b.*,
        (1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n.n))::INTEGER AS r_score,
        (1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / n.n))::INTEGER AS f_score,
        (1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / n.n))::INTEGER AS m_score
    FROM b, n
)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm
FROM s
"""


def _customer_months(sales: DataFrame) -> DataFrame:
    """One row per (customer, month with a purchase), with the customer's first month."""
    months = _buyer_lines(sales).groupBy(
        "customer_id", month_start("sale_date").alias("sale_month")
    ).agg(_cents().alias("_rev"))
    first = F.min("sale_month").over(Window.partitionBy("customer_id"))
    return months.withColumn("first_month", first)


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active k months later."""
    months = _customer_months(sales).withColumn(
        "month_offset", months_between_starts("sale_month", "first_month")
    )
    active = months.groupBy(F.col("first_month").alias("cohort_month"), "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = active.where(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH cm AS (
    SELECT DISTINCT customer_id, date_trunc('month', sale_date)::DATE AS m
    FROM raw_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
), c AS (
    SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS cohort_month FROM cm
), a AS (
    SELECT cohort_month,
           ((year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month))::INTEGER AS month_offset,
           count(*) AS active_customers
    FROM c GROUP BY ALL
)
SELECT a.cohort_month, a.month_offset, s.active_customers AS cohort_size, a.active_customers,
       a.active_customers / s.active_customers AS retention
FROM a JOIN a s ON a.cohort_month = s.cohort_month AND s.month_offset = 0
"""


def new_vs_returning_monthly(sales: DataFrame) -> DataFrame:
    """Per month: first-time and returning customers and the revenue of each."""
    months = _customer_months(sales)
    is_new = F.col("sale_month") == F.col("first_month")
    return months.groupBy("sale_month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        _money(_or_zero(F.sum(F.when(is_new, F.col("_rev"))))).alias("new_revenue"),
        _money(_or_zero(F.sum(F.when(~is_new, F.col("_rev"))))).alias("returning_revenue"),
    )


NEW_VS_RETURNING_MONTHLY_SQL = """
WITH l AS (
    SELECT customer_id, date_trunc('month', sale_date)::DATE AS sale_month, amount
    FROM raw_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
), f AS (
    SELECT customer_id, min(sale_month) AS first_month FROM l GROUP BY customer_id
)
SELECT l.sale_month,
       count(DISTINCT CASE WHEN l.sale_month = f.first_month THEN l.customer_id END) AS new_customers,
       count(DISTINCT CASE WHEN l.sale_month > f.first_month THEN l.customer_id END) AS returning_customers,
       coalesce(sum(CASE WHEN l.sale_month = f.first_month THEN l.amount::DECIMAL(18,2) END), 0)::DOUBLE
           AS new_revenue,
       coalesce(sum(CASE WHEN l.sale_month > f.first_month THEN l.amount::DECIMAL(18,2) END), 0)::DOUBLE
           AS returning_revenue
FROM l JOIN f ON l.customer_id = f.customer_id
GROUP BY l.sale_month
"""


def customer_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Per repeat customer: purchase days, mean and largest gap, last purchase day."""
    days = _buyer_lines(sales).select("customer_id", "sale_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("sale_date")
    gaps = days.withColumn("_gap", F.datediff("sale_date", F.lag("sale_date").over(w)))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.min("sale_date").alias("_first"),
            F.max("_gap").alias("max_gap_days"),
            F.max("sale_date").alias("last_purchase_date"),
        )
        .where(F.col("purchase_days") >= 2)
        .select(
            "customer_id",
            "purchase_days",
            (F.datediff("last_purchase_date", "_first") / (F.col("purchase_days") - 1)).alias("avg_gap_days"),
            F.col("max_gap_days").cast("int").alias("max_gap_days"),
            "last_purchase_date",
        )
    )


CUSTOMER_PURCHASE_GAPS_SQL = """
WITH d AS (
    SELECT DISTINCT customer_id, sale_date FROM raw_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
), g AS (
    SELECT customer_id, sale_date,
           sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
    FROM d
)
SELECT customer_id, count(*) AS purchase_days,
       (max(sale_date) - min(sale_date)) / (count(*) - 1) AS avg_gap_days,
       max(gap)::INTEGER AS max_gap_days, max(sale_date) AS last_purchase_date
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""


def running_customer_value(sales: DataFrame) -> DataFrame:
    """Per (customer, day): the day's spend and the customer's spend to date."""
    daily = (
        _buyer_lines(sales)
        .groupBy("customer_id", "sale_date")
        .agg(_or_zero(_cents()).alias("_day"))
    )
    upto = Window.partitionBy("customer_id").orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "customer_id",
        "sale_date",
        _money("_day").alias("day_amount"),
        _money(F.sum("_day").over(upto)).alias("cumulative_amount"),
    )


RUNNING_CUSTOMER_VALUE_SQL = """
WITH d AS (
    SELECT customer_id, sale_date, coalesce(sum(amount::DECIMAL(18,2)), 0) AS amt
    FROM raw_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, sale_date, amt::DOUBLE AS day_amount,
       (sum(amt) OVER (PARTITION BY customer_id ORDER BY sale_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS cumulative_amount
FROM d
"""


def customer_first_store(sales: DataFrame) -> DataFrame:
    """The store, day and basket of each customer's first recorded purchase line."""
    order = F.struct(
        F.col("sale_date"), F.col("loaded_at"), F.col("transaction_id"),
        F.col("store_id").isNull(), F.col("store_id"),
    )
    first = F.min_by(F.struct("sale_date", "store_id", "transaction_id"), order)
    return (
        _buyer_lines(sales)
        .groupBy("customer_id")
        .agg(first.alias("_f"))
        .select(
            "customer_id",
            F.col("_f.sale_date").alias("first_sale_date"),
            F.col("_f.store_id").alias("first_store_id"),
            F.col("_f.transaction_id").alias("first_transaction_id"),
        )
    )


CUSTOMER_FIRST_STORE_SQL = """
SELECT customer_id, first_sale_date, first_store_id, first_transaction_id FROM (
    SELECT customer_id, sale_date AS first_sale_date, store_id AS first_store_id,
           transaction_id AS first_transaction_id,
           row_number() OVER (PARTITION BY customer_id
               ORDER BY sale_date, loaded_at, transaction_id, store_id NULLS LAST) AS rn
    FROM raw_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
) WHERE rn = 1
"""


def pareto_customers(sales: DataFrame, share: Fraction = Fraction(4, 5)) -> DataFrame:
    """The fewest customers whose revenue reaches ``share`` of all customer revenue."""
    revenue = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_or_zero(_cents()).alias("_rev"))
    )
    stats = revenue.agg(F.count(F.lit(1)).alias("n"), F.sum("_rev").alias("t")).first()
    customers, total = stats["n"], stats["t"] or 0
    ordered = running_totals(
        revenue,
        [F.col("_rev").desc(), F.col("customer_id").asc()],
        {"_k": F.lit(1).cast("long"), "_cum": F.col("_rev")},
    )
    # cum >= share * total, in whole cents and integers only.
    reached = F.col("_cum") * F.lit(share.denominator) >= F.lit(total * share.numerator)
    top = ordered.where(reached).agg(F.min("_k").alias("top_customers"))
    return top.select(
        F.lit(customers).cast("long").alias("customers"),
        _money(F.lit(total).cast("long")).alias("total_revenue"),
        F.col("top_customers").cast("long").alias("top_customers"),
        F.try_divide(F.col("top_customers").cast("double"), F.lit(float(customers))).alias("top_share"),
    )


PARETO_CUSTOMERS_SQL = """
WITH r AS (
    SELECT customer_id, coalesce(sum(amount::DECIMAL(18,2)), 0) AS rev
    FROM raw_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
), c AS (
    SELECT row_number() OVER (ORDER BY rev DESC, customer_id) AS k,
           sum(rev) OVER (ORDER BY rev DESC, customer_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM r
), t AS (SELECT count(*) AS customers, coalesce(sum(rev), 0) AS total FROM r)
SELECT customers, total_revenue, top_customers, top_customers / nullif(customers, 0) AS top_share
FROM (
    SELECT t.customers, t.total::DOUBLE AS total_revenue,
           (SELECT min(k) FROM c WHERE cum >= 0.8 * t.total)::BIGINT AS top_customers
    FROM t
)
"""


def discount_depth_monthly(sales: DataFrame, products: DataFrame) -> DataFrame:
    """How far below list price each category sold by month, and its deepest discount.

    Lines without a listed price, a unit price, a date or a positive quantity are left out.
    """
    listed = products.where("base_price > 0").select("product_id", "category", "base_price")
    lines = sales.where("quantity > 0 AND unit_price IS NOT NULL AND sale_date IS NOT NULL").join(listed, "product_id")
    value = lambda price: from_cents(F.sum(cents(price) * F.col("quantity")))
    return (
        lines.groupBy(F.trunc("sale_date", "month").alias("sale_month"), "category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            value("base_price").alias("list_value"),
            value("unit_price").alias("sold_value"),
            F.max(1 - F.col("unit_price") / F.col("base_price")).alias("deepest_discount"),
        )
        .select(
            "sale_month", "category", "lines", "list_value", "sold_value",
            (1 - F.col("sold_value") / F.col("list_value")).alias("discount_rate"), "deepest_discount",
        )
    )


DISCOUNT_DEPTH_MONTHLY_SQL = """
SELECT date_trunc('month', s.sale_date)::DATE AS sale_month, p.category, count(*) AS lines,
       sum(p.base_price * s.quantity) AS list_value, sum(s.unit_price * s.quantity) AS sold_value,
       1 - sum(s.unit_price * s.quantity) / sum(p.base_price * s.quantity) AS discount_rate,
       max(1 - s.unit_price / p.base_price) AS deepest_discount
FROM raw_sales s JOIN raw_products p ON s.product_id = p.product_id
WHERE s.quantity > 0 AND s.unit_price IS NOT NULL AND s.sale_date IS NOT NULL AND p.base_price > 0
GROUP BY 1, 2
"""


def returns_matched_to_purchases(sales: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest purchase of that product on an earlier day.

    Purchases are first reduced to the last one of each day, so one pass over a
    customer's days with a product finds all matches. A return without customer,
    product or date matches nothing.
    """
    copied = ["transaction_id", "customer_id", "store_id", "product_id", "sale_date", "quantity", "unit_price"]
    keyed = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("sale_date").isNotNull()
    returned = sales.where("quantity < 0").select(*copied)
    bought = (
        sales.where("quantity > 0").where(keyed)
        .groupBy("customer_id", "product_id", "sale_date")
        .agg(F.max(F.struct("transaction_id", "unit_price")).alias("_bought"))
        .withColumn("_purchase", F.struct("_bought.*", F.col("sale_date").alias("day")))
        .drop("_bought")
    )
    earlier = (
        Window.partitionBy("customer_id", "product_id")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    matched = (
        returned.where(keyed)
        .unionByName(bought, allowMissingColumns=True)
        .withColumn("_match", F.last("_purchase", ignorenulls=True).over(earlier))
        .where("_purchase IS NULL")
        .drop("_purchase")
    )
    return matched.unionByName(returned.where(~keyed), allowMissingColumns=True).select(
        *copied,
        F.col("_match.transaction_id").alias("purchase_transaction_id"),
        F.col("_match.day").alias("purchase_date"),
        F.col("_match.unit_price").alias("purchase_unit_price"),
        F.datediff("sale_date", "_match.day").alias("days_since_purchase"),
    )


RETURNS_MATCHED_TO_PURCHASES_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS n FROM raw_sales WHERE quantity < 0)
SELECT r.transaction_id, r.customer_id, r.store_id, r.product_id, r.sale_date, r.quantity, r.unit_price,
       b.transaction_id AS purchase_transaction_id, b.sale_date AS purchase_date,
       b.unit_price AS purchase_unit_price, (r.sale_date - b.sale_date)::INTEGER AS days_since_purchase
FROM r LEFT JOIN raw_sales b
  ON b.quantity > 0 AND b.customer_id = r.customer_id AND b.product_id = r.product_id AND b.sale_date < r.sale_date
QUALIFY row_number() OVER (
    PARTITION BY r.n ORDER BY b.sale_date DESC, b.transaction_id DESC, b.unit_price DESC NULLS LAST) = 1
"""
