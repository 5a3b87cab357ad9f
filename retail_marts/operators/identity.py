"""Customer identity clusters: ids that are probably one person or household.

Two ids are linked when any of their rows share a normalised email, or a
normalised name together with a signup date. Instead of pairing every id with
every other id that shares a value, which is quadratic in a popular value,
the links are kept as (id, shared value) edges, one per distinct pair, and the
clusters are their connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.text import normalized_email, normalized_name
from retail_marts.operators.components import connected_components


def identity_links(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, link) edges; a link is a shared email or name+signup."""
    email = customers.select(
        "customer_id", F.concat(F.lit("e:"), normalized_email("email")).alias("link")
    )
    name = customers.select(
        "customer_id",
        F.concat(F.lit("n:"), normalized_name("customer_name"), F.lit("|"), F.col("signup_date").cast("string")).alias("link"),
    )
    return email.unionByName(name).where(F.col("link").isNotNull()).distinct()


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Ids in clusters of two or more: cluster_id is the least id of the cluster."""
    labels = connected_components(identity_links(customers), "customer_id", "link")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
        .select("customer_id", F.col("label").alias("cluster_id"), "cluster_size")
    )


# Reference SQL (DuckDB): reachability over shared links by recursion.
CUSTOMER_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, link FROM (
        SELECT customer_id, 'e:' || nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS link
        FROM raw_customers
        UNION ALL
        SELECT customer_id, 'n:' || nullif(regexp_replace(lower(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')),
                                                         '\s+', ' ', 'g'), '')
               || '|' || CAST(signup_date AS VARCHAR)
        FROM raw_customers
    ) WHERE link IS NOT NULL
), edges AS (
    SELECT DISTINCT a.customer_id AS x, b.customer_id AS y FROM links a JOIN links b ON a.link = b.link
), reach(x, y) AS (
    SELECT x, y FROM edges
    UNION
    SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x
), clusters AS (
    SELECT x AS customer_id, min(y) AS cluster_id FROM reach GROUP BY x
), sizes AS (
    SELECT cluster_id, count(*) AS cluster_size FROM clusters GROUP BY cluster_id
)
SELECT c.customer_id, c.cluster_id, s.cluster_size
FROM clusters c JOIN sizes s ON c.cluster_id = s.cluster_id
WHERE s.cluster_size >= 2
"""
