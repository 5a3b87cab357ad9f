"""Market-basket analysis: product pairs, frequent itemsets and association rules.

A basket is a transaction id with its set of distinct non-NULL products.

Pair affinity counts, for every product pair, the baskets holding both. Only
products in at least two baskets can be in a pair that is, so the pair step
first drops the rest. Every basket lists its own pairs; adaptive execution
splits a huge basket's share of that join over several tasks.

Frequent itemsets and rules use Spark MLlib's FP-Growth, an exact, parallel
algorithm (PFP): it counts items, then mines conditional trees for groups of
items on different executors, without generating candidate sets.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.session import written


def basket_items(sales: DataFrame) -> DataFrame:
    """Distinct (transaction_id, product_id) pairs with a product."""
    return sales.where(F.col("product_id").isNotNull()).select("transaction_id", "product_id").distinct()


def product_pair_affinity(sales: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Support, confidence both ways and lift of product pairs sharing at least
    ``min_baskets`` baskets."""
    items = written(basket_items(sales), "baskets")
    n = items.select("transaction_id").distinct().count()
    frequent = written(
        items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_baskets")).where(F.col("_baskets") >= min_baskets), "baskets"
    )
    kept = written(items.join(frequent.select("product_id"), "product_id", "left_semi"), "baskets")
    pairs = (
        kept.withColumnRenamed("product_id", "product_a")
        .join(kept.withColumnRenamed("product_id", "product_b"), "transaction_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_baskets"))
        .where(F.col("pair_baskets") >= min_baskets)
    )
    ca = frequent.select(F.col("product_id").alias("product_a"), F.col("_baskets").alias("_ca"))
    cb = frequent.select(F.col("product_id").alias("product_b"), F.col("_baskets").alias("_cb"))
    support = F.col("pair_baskets") / F.lit(float(n))
    return (
        pairs.join(ca, "product_a")
        .join(cb, "product_b")
        .select(
            "product_a", "product_b", "pair_baskets",
            support.alias("support"),
            (F.col("pair_baskets") / F.col("_ca")).alias("confidence_ab"),
            (F.col("pair_baskets") / F.col("_cb")).alias("confidence_ba"),
            (support * F.lit(float(n)) * F.lit(float(n)) / (F.col("_ca") * F.col("_cb"))).alias("lift"),
        )
    )


PRODUCT_PAIR_AFFINITY_SQL = """
WITH i AS (SELECT DISTINCT transaction_id, product_id FROM raw_sales WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT transaction_id) AS n FROM i),
c AS (SELECT product_id, count(*) AS baskets FROM i GROUP BY product_id),
p AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets
    FROM i a JOIN i b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT p.product_a, p.product_b, p.pair_baskets,
       p.pair_baskets / n.n AS support,
       p.pair_baskets / ca.baskets AS confidence_ab,
       p.pair_baskets / cb.baskets AS confidence_ba,
       (p.pair_baskets / n.n) * n.n * n.n / (ca.baskets * cb.baskets) AS lift
FROM p, n, c ca, c cb
WHERE ca.product_id = p.product_a AND cb.product_id = p.product_b
"""


def _baskets(sales: DataFrame) -> DataFrame:
    return basket_items(sales).groupBy("transaction_id").agg(F.collect_set("product_id").alias("items"))


def min_support_count(n: int, share: float) -> int:
    return max(2, math.ceil(share * n))


def _fp_growth(sales: DataFrame, share: float, min_confidence: float):
    baskets = _baskets(sales)
    n = baskets.count()
    min_count = min_support_count(n, share)
    # FP-Growth keeps sets in at least ceil(minSupport * n) baskets; half a basket
    # below the count keeps that ceiling exact despite floating point.
    model = FPGrowth(
        itemsCol="items", minSupport=(min_count - 0.5) / max(n, 1), minConfidence=min_confidence
    ).fit(baskets)
    return model, n


def frequent_itemsets(sales: DataFrame, share: float = 0.0005) -> DataFrame:
    """Every product set in at least ``max(2, ceil(share * N))`` of the N baskets."""
    model, n = _fp_growth(sales, share, 1.0)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").alias("support_count"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def association_rules(sales: DataFrame, share: float = 0.0005, min_confidence: float = 0.1) -> DataFrame:
    """Rules X -> y over the frequent itemsets with confidence at least ``min_confidence``."""
    model, _ = _fp_growth(sales, share, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.element_at("consequent", 1).alias("consequent"),
        "support",
        "confidence",
        "lift",
    )


# Reference SQL (DuckDB): every subset of every basket, grown one larger item at a time.
FREQUENT_ITEMSETS_SQL = """
WITH RECURSIVE b AS (
    SELECT transaction_id AS t, list_sort(list(DISTINCT product_id)) AS items
    FROM raw_sales WHERE product_id IS NOT NULL GROUP BY transaction_id
), n AS (SELECT count(*) AS n FROM b),
starts AS (SELECT t, items, unnest(generate_series(1, len(items))) AS i FROM b),
s(t, items, subset, last_i) AS (
    SELECT t, items, [items[i]], i FROM starts
    UNION ALL
    SELECT t, items, list_append(subset, items[j]), j
    FROM (SELECT t, items, subset, unnest(generate_series(last_i + 1, len(items))) AS j FROM s
          WHERE last_i < len(items))
)
SELECT subset AS items, len(subset)::INTEGER AS size, count(*) AS support_count,
       count(*) / any_value(n.n) AS support
FROM s, n
GROUP BY subset
HAVING count(*) >= greatest(2, ceil(0.0005 * any_value(n.n)))
"""

ASSOCIATION_RULES_SQL = f"""
WITH f AS ({FREQUENT_ITEMSETS_SQL}),
r AS (
    SELECT items, support_count, support, unnest(generate_series(1, size)) AS i FROM f WHERE size >= 2
),
x AS (
    SELECT list_concat(items[1:i - 1], items[i + 1:]) AS antecedent, items[i] AS consequent,
           support_count, support
    FROM r
)
SELECT x.antecedent, x.consequent, x.support,
       x.support_count / fa.support_count AS confidence,
       (x.support_count / fa.support_count) / fy.support AS lift
FROM x JOIN f fa ON fa.items = x.antecedent JOIN f fy ON fy.items = [x.consequent]
WHERE x.support_count / fa.support_count >= 0.1
"""
