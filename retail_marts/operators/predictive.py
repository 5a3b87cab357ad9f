"""Predictive marketing and replenishment jobs built on Spark MLlib.

All features are per-customer (or per product and store) aggregates of the
sales fact, computed with the same grouping rules as the metric models, and
the models are MLlib's distributed estimators. Models that learn from the
past train on the state of the warehouse at an earlier cut-off and are applied
to the state at ``as_of``:

* churn: customers who bought before ``as_of - 90 days`` are labelled by
  whether they bought again in the last 90 days;
* customer value: the spend of the last 182 days is learned from the features
  at ``as_of - 182 days``, then predicted for the next 182 days.

Seeds are fixed, so reruns over the same tables give the same output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.functions.money import money_total
from retail_marts.operators.scd2 import current_customers_dedup, in_force
from retail_marts.session import written

AS_OF = dt.date(2024, 12, 31)
SEED = 42


def customer_features(sales: DataFrame, as_of: dt.date, days: int | None = None) -> DataFrame:
    """Recency, frequency, spend, tenure and basket habits per customer, from the
    lines dated on or before ``as_of``; with ``days``, only from that many last days."""
    lines = sales.where(
        F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull() & (F.col("sale_date") <= F.lit(as_of))
    )
    if days is not None:
        lines = lines.where(F.col("sale_date") > F.lit(as_of - dt.timedelta(days=days)))
    return lines.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("sale_date")).alias("recency_days"),
        F.datediff(F.lit(as_of), F.min("sale_date")).alias("tenure_days"),
        F.count_distinct("transaction_id").alias("frequency"),
        money_total("amount").alias("monetary"),
        F.count_distinct("sale_date").alias("active_days"),
        F.count(F.lit(1)).alias("lines"),
    )


def _spend_between(sales: DataFrame, start: dt.date, end: dt.date, out: str) -> DataFrame:
    """Spend per customer on days in (start, end]."""
    window = (F.col("sale_date") > F.lit(start)) & (F.col("sale_date") <= F.lit(end))
    return (
        sales.where(F.col("customer_id").isNotNull() & window)
        .groupBy("customer_id")
        .agg(money_total("amount").alias(out))
    )


def _log1p_features(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_l_{c}") for c in cols])


def _tier_column() -> Column:
    return F.coalesce(F.lower(F.trim(F.col("tier"))), F.lit("unknown"))


# ---- segments -----------------------------------------------------------------


def customer_segments(sales: DataFrame, customers: DataFrame, k: int = 5, as_of: dt.date = AS_OF) -> DataFrame:
    """k-means segments of buying customers on log recency, frequency and spend.

    Segments are numbered 1..k by the mean spend of their members, highest
    first, so segment 1 is always the most valuable group.
    """
    feats = customer_features(sales, as_of)
    logged = _log1p_features(feats, ["recency_days", "frequency", "monetary"])
    assembler = VectorAssembler(inputCols=["_l_recency_days", "_l_frequency", "_l_monetary"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=SEED)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(logged)
    clustered = model.transform(logged)
    order = clustered.groupBy("_cluster").agg(F.avg("monetary").alias("_mean"))
    numbered = order.select(
        "_cluster", F.row_number().over(Window.orderBy(F.col("_mean").desc(), F.col("_cluster"))).alias("segment")
    )
    tiers = current_customers_dedup(customers).select("customer_id", "tier")
    return (
        clustered.join(F.broadcast(numbered), "_cluster")
        .join(tiers, "customer_id", "left")
        .select("customer_id", "tier", "recency_days", "frequency", "monetary", F.col("segment").cast("int"))
    )


# ---- recommendations -------------------------------------------------------------


def product_recommendations(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` catalog products per buying customer that the customer has not
    bought yet: the best sellers of the categories they buy.

    A candidate scores the customer's share of lines in its category times its
    own share of that category's lines. A customer who bought n products of a
    category finds the k best others among its first k + n, so candidates grow
    with the customer's own lines and never with the catalog. Products without
    a category form one.
    """
    catalog = products.select("product_id", F.lower(F.trim(F.coalesce("category", F.lit("")))).alias("_category"))
    lines = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("_lines"))
    bought = written(lines.join(catalog, "product_id"), "recommendations")
    in_category = Window.partitionBy("_category")
    sellers = written(
        bought.groupBy("_category", "product_id")
        .agg(F.sum("_lines").alias("_sold"))
        .select(
            "_category",
            "product_id",
            (F.col("_sold") / F.sum("_sold").over(in_category)).alias("_popularity"),
            F.row_number().over(in_category.orderBy(F.desc("_sold"), "product_id")).alias("_place"),
        ),
        "recommendations",
    )
    tastes = bought.groupBy("customer_id", "_category").agg(F.sum("_lines").alias("_own"), F.count(F.lit(1)).alias("_known"))
    own_share = F.col("_own") / F.sum("_own").over(Window.partitionBy("customer_id"))
    places = F.explode(F.sequence(F.lit(1), (F.col("_known") + k).cast("int")))
    scored = (
        tastes.withColumn("_share", own_share)
        .select("customer_id", "_category", "_share", places.alias("_place"))
        .join(sellers, ["_category", "_place"])
        .select("customer_id", "product_id", (F.col("_share") * F.col("_popularity")).alias("score"))
        .join(bought.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("product_id")))
    return (
        scored.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("customer_id", "product_id", F.col("rank").cast("int"), "score")
    )


# ---- demand forecast ---------------------------------------------------------------


def last_monday(as_of: dt.date) -> dt.date:
    """First day of the last week that is complete on ``as_of``."""
    after = as_of + dt.timedelta(days=1)
    return after - dt.timedelta(days=after.weekday() + 7)


def weekly_units(sales: DataFrame, as_of: dt.date, weeks: int) -> DataFrame:
    """Units sold per (product, store) and week, for the last complete weeks up to ``as_of``.

    ``_age`` is 0 for the last of them. Weeks without sales have no row.
    """
    monday = last_monday(as_of)
    week_start = F.date_trunc("week", F.col("sale_date")).cast("date")
    age = (F.datediff(F.lit(monday), week_start) / 7).cast("int")
    return (
        sales.where(
            F.col("product_id").isNotNull() & F.col("store_id").isNotNull() & (F.col("quantity") > 0)
            & (F.col("sale_date") >= F.lit(monday - dt.timedelta(weeks=weeks - 1)))
            & (F.col("sale_date") < F.lit(monday + dt.timedelta(weeks=1)))
        )
        .groupBy("product_id", "store_id", age.alias("_age"))
        .agg(F.sum("quantity").alias("_units"))
    )


def weekly_demand_forecast(sales: DataFrame, as_of: dt.date = AS_OF, history: int = 52) -> DataFrame:
    """Next week's units sold per (product, store).

    Trade as a whole is expected to stay at the mean of the last four complete
    weeks. Each product and store gets its share of the units of the last
    ``history`` weeks: most sell only now and then, so a year says more about
    their share than a month does.
    """
    pairs = written(
        weekly_units(sales, as_of, history).groupBy("product_id", "store_id").agg(
            F.sum("_units").alias("_base"),
            F.coalesce(F.sum(F.when(F.col("_age") < 4, F.col("_units"))), F.lit(0).cast("long")).alias("units_last_4_weeks"),
            F.count(F.lit(1)).alias("weeks_with_sales"),
        ),
        "demand",
    )
    total, recent = pairs.agg(F.sum("_base"), F.sum("units_last_4_weeks")).first()
    return pairs.select(
        "product_id", "store_id", F.lit(last_monday(as_of) + dt.timedelta(weeks=1)).alias("forecast_week"),
        (F.col("_base") * F.lit(recent / 4 / total if total else 0.0)).alias("forecast_units"),
        "units_last_4_weeks", "weeks_with_sales",
    )


def demand_forecast_backtest(sales: DataFrame, as_of: dt.date = AS_OF, weeks: int = 12, history: int = 40) -> DataFrame:
    """How well the demand forecast would have done in each of the last ``weeks`` weeks.

    Each week is forecast by the rule of ``weekly_demand_forecast`` from the
    ``history`` weeks before it, and compared with what was sold and with a plain
    average of the same weeks. Errors are squared and summed over every (product,
    store) that sold in the week or its history. A week without sales still has its row.

    Both forecasts are a factor times the units b of the history, so the error
    against the units a follows from the sums of a*a, a*b and b*b. The many sums of a pair
    are taken over its sorted weeks, so a task holds them for one pair at a time.
    """
    units, age = F.col("_units"), F.col("_age")
    pair = Window.partitionBy("product_id", "store_id")
    total = lambda first, last: F.coalesce(F.sum(F.when(age.between(first, last), units)).over(pair), F.lit(0)).cast("double")
    spans = [
        F.struct(
            F.lit(week).alias("_week"), total(week, week).alias("a"),
            total(week + 1, week + history).alias("b"), total(week + 1, week + 4).alias("recent"),
        ).alias(f"_w{week}")
        for week in range(weeks)
    ]
    sold = weekly_units(sales, as_of, weeks + history)
    pairs = sold.select("_age", F.min("_age").over(pair).alias("_latest"), *spans).where("_age = _latest")
    sums = (
        pairs.select(F.inline(F.array(*[f"_w{week}" for week in range(weeks)])))
        .where("a > 0 OR b > 0")
        .groupBy("_week")
        .agg(F.count(F.lit(1)).alias("pairs"), *[F.sum(F.expr(e)).alias(n) for n, e in
             {"a": "a", "b": "b", "recent": "recent", "aa": "a * a", "ab": "a * b", "bb": "b * b"}.items()])
        .withColumn("share", F.expr("coalesce(try_divide(recent / 4, b), 0)"))
    )
    every = sales.sparkSession.range(weeks).select(F.col("id").cast("int").alias("_week"))
    error = lambda factor: F.expr(f"aa - 2 * {factor} * ab + {factor} * {factor} * bb")
    return every.join(sums, "_week", "left").na.fill(0).select(
        F.date_sub(F.lit(last_monday(as_of)), F.col("_week") * 7).alias("week_start"),
        "pairs",
        F.col("a").cast("long").alias("actual_units"),
        (F.col("b") * F.col("share")).alias("forecast_units"),
        error("share").alias("squared_error"),
        error(f"(1D / {history})").alias("baseline_squared_error"),
    )


DEMAND_FORECAST_BACKTEST_SQL = """
WITH u AS (
    SELECT product_id, store_id, (DATE '2024-12-23' - date_trunc('week', sale_date)::DATE) // 7 AS age, sum(quantity) AS units
    FROM raw_sales
    WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND quantity > 0 AND sale_date < DATE '2024-12-30'
    GROUP BY ALL
), k AS (SELECT unnest(range(12)) AS k), p AS (
    SELECT k, coalesce(sum(units) FILTER (WHERE age = k), 0) AS actual, coalesce(sum(units) FILTER (WHERE age > k), 0) AS base,
           coalesce(sum(units) FILTER (WHERE age BETWEEN k + 1 AND k + 4), 0) AS recent
    FROM k JOIN u ON age BETWEEN k AND k + 40
    GROUP BY k, product_id, store_id
), f AS (
    SELECT *, coalesce(base * (sum(recent) OVER (PARTITION BY k) / 4) / nullif(sum(base) OVER (PARTITION BY k), 0), 0) AS forecast
    FROM p
)
SELECT (DATE '2024-12-23' - (7 * k)::INTEGER) AS week_start, count(actual) AS pairs,
       coalesce(sum(actual), 0)::BIGINT AS actual_units, coalesce(sum(forecast), 0) AS forecast_units,
       coalesce(sum((forecast - actual) ** 2), 0) AS squared_error,
       coalesce(sum((base / 40 - actual) ** 2), 0) AS baseline_squared_error
FROM k LEFT JOIN f USING (k) GROUP BY k
"""


# ---- churn and customer value --------------------------------------------------------

_MODEL_FEATURES = ["recency_days", "tenure_days", "frequency", "monetary", "active_days", "lines"]


def _feature_pipeline(stages_after: list) -> Pipeline:
    logged = [f"_l_{c}" for c in _MODEL_FEATURES]
    indexer = StringIndexer(inputCol="_tier", outputCol="_tier_ix", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["_tier_ix"], outputCols=["_tier_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=logged + ["_tier_vec"], outputCol="_features")
    return Pipeline(stages=[indexer, encoder, assembler, *stages_after])


def _scoring_frame(sales: DataFrame, customers: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Every current customer with features at ``as_of``; non-buyers get zeros and
    their tenure since signup."""
    current = current_customers_dedup(customers).select("customer_id", "tier", "signup_date")
    feats = customer_features(sales, as_of, days)
    j = current.join(feats, "customer_id", "left")
    since_signup = F.greatest(F.datediff(F.lit(as_of), F.col("signup_date")), F.lit(0))
    filled = j.select(
        "customer_id", "tier",
        F.coalesce("recency_days", since_signup, F.lit(0)).alias("recency_days"),
        F.coalesce("tenure_days", since_signup, F.lit(0)).alias("tenure_days"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("frequency", "active_days", "lines")],
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
    )
    return _log1p_features(filled.withColumn("_tier", _tier_column()), _MODEL_FEATURES)


def _training_frame(sales: DataFrame, customers: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """Earlier buyers with features and tier as they stood at ``cutoff``."""
    tiers = in_force(customers, cutoff).groupBy("customer_id").agg(F.max_by("tier", F.struct("valid_from", "tier")).alias("tier"))
    feats = customer_features(sales, cutoff, days).join(tiers, "customer_id", "left")
    return _log1p_features(feats.withColumn("_tier", _tier_column()), _MODEL_FEATURES)


def churn_propensity(sales: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF, horizon_days: int = 90, history_days: int = 365) -> DataFrame:
    """Probability that each current customer does not buy again, from a logistic
    regression trained on which earlier buyers stopped buying.

    Of ``history_days`` of sales, the last ``horizon_days`` say who came back, so
    features look back over the remaining days, in training and in scoring alike."""
    cutoff = as_of - dt.timedelta(days=horizon_days)
    returned = _spend_between(sales, cutoff, as_of, "_later").select("customer_id", F.lit(0.0).alias("_returned"))
    train = _training_frame(sales, customers, cutoff, history_days - horizon_days).join(returned, "customer_id", "left").withColumn(
        "_label", F.when(F.col("_returned").isNull(), 1.0).otherwise(0.0)
    )
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=0.01)
    model = _feature_pipeline([lr]).fit(train)
    scored = model.transform(_scoring_frame(sales, customers, as_of, history_days - horizon_days))
    return scored.select(
        "customer_id", "tier", "recency_days", "frequency", "monetary",
        vector_to_array(F.col("probability"))[1].alias("churn_probability"),
    )


def clv_prediction(sales: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF, horizon_days: int = 182, history_days: int = 365) -> DataFrame:
    """Each current customer's expected spend over the next ``horizon_days``, from
    gradient-boosted trees trained on how earlier features predicted the spend
    of the following ``horizon_days``. Features look back over as many days in
    scoring as in training, which ``history_days`` of sales allow."""
    cutoff = as_of - dt.timedelta(days=horizon_days)
    later = _spend_between(sales, cutoff, as_of, "_target")
    train = _training_frame(sales, customers, cutoff, history_days - horizon_days).join(later, "customer_id", "left").withColumn(
        "_target", F.coalesce(F.col("_target"), F.lit(0.0))
    )
    gbt = GBTRegressor(featuresCol="_features", labelCol="_target", predictionCol="_pred", maxIter=40, maxDepth=4, seed=SEED)
    model = _feature_pipeline([gbt]).fit(train)
    scored = model.transform(_scoring_frame(sales, customers, as_of, history_days - horizon_days))
    return scored.select(
        "customer_id", "tier", "frequency", "monetary",
        F.round(F.greatest(F.col("_pred"), F.lit(0.0)), 2).alias("predicted_spend"),
        F.lit(horizon_days).alias("horizon_days"),
    )
