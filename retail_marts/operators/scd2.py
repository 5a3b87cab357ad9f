"""Type 2 history: integrity checks, point-in-time lookups and change merges.

A version covers the half-open range ``[valid_from, valid_to)``; a NULL
``valid_to`` leaves it open. All work here is keyed by the entity (customer or
store), whose versions number a handful, so every window and self-comparison
stays inside one entity's few rows. Sales are attributed to versions through
an equi-join on the entity key against non-overlapping "in force" segments,
computed once per dimension, so each sales line matches at most one segment
and no per-line de-duplication is needed afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.functions.dates import month_start, utc_day
from retail_marts.functions.money import money_total
from retail_marts.functions.text import normalized_code
from retail_marts.operators.staging import current_rows
from retail_marts.session import written

FAR_FUTURE = dt.date(9999, 12, 31)


def latest_current_attributes(dim: DataFrame, key: str, ranked: list[str], carried: list[str]) -> DataFrame:
    """One row per key from its current rows: the latest ``valid_from`` wins, then
    the greater value of each ``ranked`` column in turn (NULL lowest); ``carried``
    columns break any remaining tie.

    ``max_by`` over a struct key is an ordinary aggregate, combined map-side, so
    a key's rows are never gathered in one place.
    """
    order = F.struct(F.col("valid_from"), *[F.col(c) for c in ranked + carried])
    value = F.struct(*[F.col(c) for c in ranked + carried])
    picked = current_rows(dim).groupBy(key).agg(F.max_by(value, order).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in ranked + carried])


# ---- current and as-of views ---------------------------------------------------


def current_customers_dedup(customers: DataFrame) -> DataFrame:
    """Exactly one current row per customer id; customers without one are left out.

    Among a customer's current rows the latest ``valid_from`` wins, then the
    greater tier, email and name (NULL lowest).
    """
    picked = latest_current_attributes(
        customers, "customer_id", ["tier", "email", "customer_name"], ["signup_date", "valid_from"]
    )
    return picked.select("customer_id", "customer_name", "email", "signup_date", "tier", "valid_from")


CURRENT_CUSTOMERS_DEDUP_SQL = """
SELECT customer_id, customer_name, email, signup_date, tier, valid_from FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC,
        tier DESC NULLS LAST, email DESC NULLS LAST, customer_name DESC NULLS LAST,
        signup_date DESC NULLS LAST) AS rn
    FROM raw_customers WHERE is_current
) WHERE rn = 1
"""


def in_force(dim: DataFrame, day: dt.date | Column) -> DataFrame:
    """Versions in force on ``day`` by their validity range, whatever the flag."""
    d = day if isinstance(day, Column) else F.lit(day)
    return dim.where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))


def customer_dimension_as_of(customers: DataFrame, day: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    return in_force(customers, day)


CUSTOMER_DIMENSION_AS_OF_SQL = """
SELECT * FROM raw_customers
WHERE valid_from <= DATE '2024-06-30' AND (valid_to IS NULL OR DATE '2024-06-30' < valid_to)
"""


# ---- point-in-time attribution ------------------------------------------------


def in_force_segments(dim: DataFrame, key: str, attribute: str) -> DataFrame:
    """Non-overlapping ``[seg_start, seg_end)`` ranges per key with the attribute in
    force there: of the versions covering a range, the latest ``valid_from`` wins,
    then the greater attribute value. Ranges no version covers are left out."""
    versions = (
        dim.select(key, "valid_from", "valid_to", attribute)
        .where(F.col(key).isNotNull() & F.col("valid_from").isNotNull())
        .distinct()
    )
    bounds = (
        versions.select(key, F.col("valid_from").alias("seg_start"))
        .unionByName(
            versions.where(F.col("valid_to").isNotNull()).select(key, F.col("valid_to").alias("seg_start"))
        )
        .distinct()
    )
    seg_end = F.lead("seg_start").over(Window.partitionBy(key).orderBy("seg_start"))
    segments = bounds.withColumn("seg_end", seg_end)
    covering = segments.join(versions, key).where(
        (F.col("valid_from") <= F.col("seg_start"))
        & (F.col("valid_to").isNull() | (F.col("seg_start") < F.col("valid_to")))
    )
    return covering.groupBy(key, "seg_start", "seg_end").agg(
        F.max_by(F.col(attribute), F.struct(F.col("valid_from"), F.col(attribute))).alias(attribute)
    )


def attach_in_force(
    lines: DataFrame, dim: DataFrame, key: str, attribute: str, out: str, day: str = "sale_date"
) -> DataFrame:
    """Add ``out``: the attribute of ``key``'s version in force on ``day`` (NULL if none).

    The segments are written first, so Spark knows their real size: it broadcasts
    them when they are under its threshold, and the lines are not shuffled.
    """
    segments = in_force_segments(dim, key, attribute)
    seg = written(segments.select(F.col(key).alias("_k"), "seg_start", "seg_end", F.col(attribute).alias(out)), "segments")
    cond = (
        (lines[key] == seg["_k"])
        & (seg["seg_start"] <= lines[day])
        & (seg["seg_end"].isNull() | (lines[day] < seg["seg_end"]))
    )
    return lines.join(seg, cond, "left").drop("_k", "seg_start", "seg_end")


def point_in_time_sales(sales: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """Each sales line with the customer tier and store type in force on its sale date."""
    lines = sales.select("transaction_id", "customer_id", "store_id", "product_id", "sale_date", "amount")
    lines = attach_in_force(lines, customers, "customer_id", "tier", "tier_at_sale")
    return attach_in_force(lines, stores, "store_id", "store_type", "store_type_at_sale")


def in_force_sql(dim: str, key: str, attr: str) -> str:
    return f"""(SELECT d.{attr} FROM {dim} d WHERE d.{key} = s.{key} AND d.valid_from <= s.sale_date
        AND (d.valid_to IS NULL OR s.sale_date < d.valid_to)
        ORDER BY d.valid_from DESC, d.{attr} DESC NULLS LAST LIMIT 1)"""


POINT_IN_TIME_SALES_SQL = f"""
SELECT s.transaction_id, s.customer_id, s.store_id, s.product_id, s.sale_date, s.amount,
       {in_force_sql("raw_customers", "customer_id", "tier")} AS tier_at_sale,
       {in_force_sql("raw_stores", "store_id", "store_type")} AS store_type_at_sale
FROM raw_sales s
"""


def tier_revenue_at_sale(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly lines, baskets and revenue by the tier customers held when they bought."""
    lines = sales.select("transaction_id", "customer_id", "sale_date", "amount")
    lines = attach_in_force(lines, customers, "customer_id", "tier", "tier")
    return lines.groupBy(month_start("sale_date").alias("sale_month"), "tier").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("transaction_id").alias("transactions"),
        money_total("amount").alias("revenue"),
    )


TIER_REVENUE_AT_SALE_SQL = f"""
WITH l AS (
    SELECT date_trunc('month', s.sale_date)::DATE AS sale_month, s.transaction_id, s.amount,
           {in_force_sql("raw_customers", "customer_id", "tier")} AS tier
    FROM raw_sales s
)
SELECT sale_month, tier, count(*) AS lines, count(DISTINCT transaction_id) AS transactions,
       coalesce(sum(amount::DECIMAL(18,2)), 0)::DOUBLE AS revenue
FROM l GROUP BY sale_month, tier
"""


# ---- history summaries -------------------------------------------------------


def customer_tier_transitions(customers: DataFrame) -> DataFrame:
    """Counts of consecutive tier changes in each customer's history."""
    rows = customers.distinct()
    w = Window.partitionBy("customer_id").orderBy(
        F.col("valid_from").asc_nulls_first(),
        F.col("is_current").asc_nulls_first(),
        F.col("tier").asc_nulls_first(),
    )
    pairs = rows.select("customer_id", F.lag("tier").over(w).alias("from_tier"), F.col("tier").alias("to_tier"),
                        F.row_number().over(w).alias("_pos"))
    changes = pairs.where((F.col("_pos") > 1) & ~F.col("from_tier").eqNullSafe(F.col("to_tier")))
    return changes.groupBy("from_tier", "to_tier").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("customer_id").alias("customers")
    )


CUSTOMER_TIER_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_customers), p AS (
    SELECT customer_id,
           lag(tier) OVER w AS from_tier, tier AS to_tier, row_number() OVER w AS pos
    FROM d
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from ASC NULLS FIRST,
                 is_current ASC NULLS FIRST, tier ASC NULLS FIRST)
)
SELECT from_tier, to_tier, count(*) AS transitions, count(DISTINCT customer_id) AS customers
FROM p WHERE pos > 1 AND from_tier IS DISTINCT FROM to_tier
GROUP BY from_tier, to_tier
"""


def store_change_history(stores: DataFrame) -> DataFrame:
    """Per store: versions, type and location changes, first start, current rows."""
    counted = stores.groupBy(*stores.columns).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("store_id").orderBy(
        F.col("valid_from").asc_nulls_first(),
        F.col("is_current").asc_nulls_first(),
        F.col("store_type").asc_nulls_first(),
        F.col("location").asc_nulls_first(),
        F.col("valid_to").asc_nulls_first(),
        F.col("store_name").asc_nulls_first(),
        F.col("opened_date").asc_nulls_first(),
    )
    changed = counted.select(
        "*",
        (F.row_number().over(w) > 1).alias("_has_prev"),
        F.lag("store_type").over(w).alias("_prev_type"),
        F.lag("location").over(w).alias("_prev_loc"),
    )
    type_change = F.col("_has_prev") & ~F.col("_prev_type").eqNullSafe(F.col("store_type"))
    loc_change = F.col("_has_prev") & ~F.col("_prev_loc").eqNullSafe(F.col("location"))
    return changed.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(type_change).alias("type_changes"),
        F.count_if(loc_change).alias("location_changes"),
        F.min("valid_from").alias("first_valid_from"),
        F.coalesce(F.sum(F.when(F.col("is_current"), F.col("_n"))), F.lit(0).cast("long")).alias("current_rows"),
    )


STORE_CHANGE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_stores), p AS (
    SELECT store_id, valid_from, row_number() OVER w AS pos,
           lag(store_type) OVER w IS DISTINCT FROM store_type AS tc,
           lag(location) OVER w IS DISTINCT FROM location AS lc
    FROM d
    WINDOW w AS (PARTITION BY store_id ORDER BY valid_from ASC NULLS FIRST, is_current ASC NULLS FIRST,
                 store_type ASC NULLS FIRST, location ASC NULLS FIRST, valid_to ASC NULLS FIRST,
                 store_name ASC NULLS FIRST, opened_date ASC NULLS FIRST)
)
SELECT p.store_id, count(*) AS versions,
       count(*) FILTER (WHERE pos > 1 AND tc) AS type_changes,
       count(*) FILTER (WHERE pos > 1 AND lc) AS location_changes,
       min(valid_from) AS first_valid_from,
       (SELECT count(*) FROM raw_stores r WHERE r.store_id = p.store_id AND r.is_current) AS current_rows
FROM p GROUP BY p.store_id
"""


# ---- integrity -----------------------------------------------------------------

VIOLATIONS = (
    "no_current", "multiple_current", "null_flag", "open_closed", "closed_current",
    "inverted_range", "repeated_version", "overlap", "gap",
)


def _integrity(dim: DataFrame, key: str, table: str) -> DataFrame:
    rows = dim.withColumnRenamed(key, "entity_id")
    others = [c for c in rows.columns if c not in ("entity_id", "valid_from", "valid_to", "is_current")]
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    order = [
        F.col("valid_from").asc_nulls_first(),
        F.col("valid_to").asc_nulls_last(),
        F.col("is_current").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in others],
    ]
    w = Window.partitionBy("entity_id").orderBy(*order)
    nonempty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    end = F.coalesce(F.col("valid_to"), F.lit(FAR_FUTURE))
    prev_end = F.max(F.when(nonempty, end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    swept = counted.select(
        "*",
        (nonempty & ((F.col("_n") > 1) | (F.col("valid_from") < prev_end))).alias("_overlap"),
        (F.col("valid_to") < F.lead("valid_from").over(w)).alias("_gap"),
    )

    def anyof(cond: Column) -> Column:
        return F.coalesce(F.max(cond), F.lit(False))

    flags = swept.groupBy("entity_id").agg(
        F.coalesce(F.sum(F.when(F.col("is_current"), F.col("_n"))), F.lit(0)).alias("_current"),
        anyof(F.col("is_current").isNull()).alias("null_flag"),
        anyof(~F.col("is_current") & F.col("valid_to").isNull()).alias("open_closed"),
        anyof(F.col("is_current") & F.col("valid_to").isNotNull()).alias("closed_current"),
        anyof(F.col("valid_to") <= F.col("valid_from")).alias("inverted_range"),
        anyof(F.col("_n") > 1).alias("repeated_version"),
        anyof(F.col("_overlap")).alias("overlap"),
        anyof(F.col("_gap")).alias("gap"),
    )
    found = F.array(
        F.when(F.col("_current") == 0, F.lit("no_current")),
        F.when(F.col("_current") >= 2, F.lit("multiple_current")),
        *[F.when(F.col(v), F.lit(v)) for v in VIOLATIONS[2:]],
    )
    return flags.select(
        F.lit(table).alias("table_name"), "entity_id", F.explode(F.array_compact(found)).alias("violation")
    )


def scd2_integrity_check(customers: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per (table, entity, defect) in the customer and store histories."""
    return _integrity(customers, "customer_id", "raw_customers").unionByName(
        _integrity(stores, "store_id", "raw_stores")
    )


def _integrity_sql(table: str, key: str, others: list[str]) -> str:
    order = ", ".join(
        ["valid_from ASC NULLS FIRST", "valid_to ASC NULLS LAST", "is_current ASC NULLS FIRST"]
        + [f"{c} ASC NULLS FIRST" for c in others]
    )
    nonempty = "(valid_to IS NULL OR valid_to > valid_from)"
    return f"""
SELECT '{table}' AS table_name, entity_id, violation FROM (
    SELECT {key} AS entity_id, 'no_current' AS violation FROM {table}
        GROUP BY {key} HAVING count(*) FILTER (WHERE is_current) = 0
    UNION ALL SELECT {key}, 'multiple_current' FROM {table}
        GROUP BY {key} HAVING count(*) FILTER (WHERE is_current) >= 2
    UNION ALL SELECT DISTINCT {key}, 'null_flag' FROM {table} WHERE is_current IS NULL
    UNION ALL SELECT DISTINCT {key}, 'open_closed' FROM {table} WHERE NOT is_current AND valid_to IS NULL
    UNION ALL SELECT DISTINCT {key}, 'closed_current' FROM {table} WHERE is_current AND valid_to IS NOT NULL
    UNION ALL SELECT DISTINCT {key}, 'inverted_range' FROM {table} WHERE valid_to <= valid_from
    UNION ALL SELECT DISTINCT {key}, 'repeated_version' FROM (
        SELECT * FROM {table} GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT DISTINCT a.{key}, 'overlap' FROM
        (SELECT *, row_number() OVER () AS rid FROM {table}) a JOIN
        (SELECT *, row_number() OVER () AS rid FROM {table}) b
        ON a.{key} = b.{key} AND a.rid < b.rid
       AND (a.valid_to IS NULL OR a.valid_to > a.valid_from)
       AND (b.valid_to IS NULL OR b.valid_to > b.valid_from)
       AND a.valid_from < coalesce(b.valid_to, DATE '9999-12-31')
       AND b.valid_from < coalesce(a.valid_to, DATE '9999-12-31')
    UNION ALL SELECT DISTINCT {key}, 'gap' FROM (
        SELECT {key}, valid_to, lead(valid_from) OVER (PARTITION BY {key} ORDER BY {order}) AS nxt
        FROM (SELECT DISTINCT * FROM {table})) WHERE valid_to < nxt
)"""


SCD2_INTEGRITY_CHECK_SQL = (
    _integrity_sql("raw_customers", "customer_id", ["customer_name", "email", "signup_date", "tier"])
    + "\nUNION ALL\n"
    + _integrity_sql("raw_stores", "store_id", ["store_name", "location", "store_type", "opened_date"])
)


# ---- change feed -----------------------------------------------------------------

UPDATE_COLUMNS = ["customer_id", "customer_name", "email", "tier", "change_type", "updated_at"]


def _change_order() -> Column:
    """Ordering of changes at the same key: later time, then delete over upsert,
    then the greater name, email and tier (NULL lowest)."""
    return F.struct(
        F.col("updated_at"), (F.col("change_type") == "delete"),
        F.col("customer_name"), F.col("email"), F.col("tier"),
    )


def normalized_feed(updates: DataFrame) -> DataFrame:
    """The feed with change types trimmed and lower-cased and exact repeats once."""
    return updates.select(
        "customer_id", "customer_name", "email", "tier",
        normalized_code("change_type").alias("change_type"), "updated_at",
    ).distinct()


def latest_customer_update(updates: DataFrame) -> DataFrame:
    """The latest change per customer; arrival order does not matter."""
    feed = normalized_feed(updates)
    return (
        feed.groupBy("customer_id")
        .agg(F.max_by(F.struct(*UPDATE_COLUMNS[1:]), _change_order()).alias("_v"))
        .select("customer_id", "_v.*")
    )


LATEST_CUSTOMER_UPDATE_SQL = r"""
WITH f AS (
    SELECT DISTINCT customer_id, customer_name, email, tier,
           lower(regexp_replace(change_type, '^\s+|\s+$', '', 'g')) AS change_type, updated_at
    FROM raw_customer_updates
)
SELECT customer_id, customer_name, email, tier, change_type, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC,
        (change_type = 'delete') DESC, customer_name DESC NULLS LAST, email DESC NULLS LAST,
        tier DESC NULLS LAST) AS rn
    FROM f
) WHERE rn = 1
"""


DIMENSION_COLUMNS = [
    "customer_id", "customer_name", "email", "signup_date", "tier", "valid_from", "valid_to", "is_current",
]


def daily_changes(updates: DataFrame) -> DataFrame:
    """The last change per customer and UTC day: (customer_id, day, kind, attributes).

    Only upserts and deletes are changes; rows of any other kind are ignored.
    """
    feed = (
        normalized_feed(updates)
        .where(F.col("change_type").isin("upsert", "delete"))
        .withColumn("day", utc_day("updated_at"))
    )
    return (
        feed.groupBy("customer_id", "day")
        .agg(F.max_by(F.struct("customer_name", "email", "tier", "change_type"), _change_order()).alias("_v"))
        .select("customer_id", "day", "_v.*")
    )


def scd2_customer_merge(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the change feed to the customer dimension as type 2 history.

    Changes are applied per customer in day order. Because an upsert equal to
    the open version does nothing, the open version before a change is fully
    determined by the change just before it (or by the dimension for the first
    one), so the whole sequence is evaluated with windows per customer instead
    of a loop:

    * an upsert is effective when nothing is open or its name, email or tier
      differs (NULL-safe) from the open version; a delete is effective when
      something is open;
    * every effective change closes what is open at its day; an effective
      upsert opens a new version, closed in turn by the next effective change;
    * a new version's signup_date is that of the open version it replaces, or
      of the customer's latest row when none is open; a new customer's is the
      day of the first version.
    """
    dim = customers.select(*DIMENSION_COLUMNS)
    changes = daily_changes(updates)

    # The open version each customer starts with (the latest current row), and the latest row of all.
    ranked = F.struct("valid_from", "tier", "email", "customer_name", "signup_date")
    start = dim.groupBy("customer_id").agg(F.max(F.when(F.col("is_current"), ranked)).alias("_o"), F.max(ranked).alias("_latest"))
    seq = changes.join(start, "customer_id", "left")
    w = Window.partitionBy("customer_id").orderBy("day")
    is_upsert = F.col("change_type") == "upsert"
    prev_kind = F.lag("change_type").over(w)
    attrs = F.struct("customer_name", "email", "tier")
    prev_attrs = F.lag(attrs).over(w)
    start_attrs = F.struct(F.col("_o.customer_name"), F.col("_o.email"), F.col("_o.tier"))
    # Open attributes just before this change; NULL when nothing is open.
    open_before = F.when(prev_kind.isNull(), F.when(F.col("_o").isNotNull(), start_attrs)).when(
        prev_kind == "upsert", prev_attrs
    )
    seq = seq.select("*", open_before.alias("_open"), F.row_number().over(w).alias("_pos"))
    changed = F.col("_open").isNull() | (
        ~F.col("_open.customer_name").eqNullSafe(F.col("customer_name"))
        | ~F.col("_open.email").eqNullSafe(F.col("email"))
        | ~F.col("_open.tier").eqNullSafe(F.col("tier"))
    )
    effective = F.when(is_upsert, changed).otherwise(F.col("_open").isNotNull())
    seq = seq.withColumn("_effective", effective)
    # Versions opened before the first delete continue the open one. A later one follows the
    # latest row there is: the last of those, unless the dimension holds a later row.
    customer = Window.partitionBy("customer_id")
    first_delete = F.min(F.when(~is_upsert, F.col("day"))).over(customer)
    continues = F.col("_o").isNotNull() & (first_delete.isNull() | (F.col("day") < first_delete))
    seq = seq.withColumn("_continues", continues)
    version = F.struct(F.col("day").alias("valid_from"), "tier", "email", "customer_name", F.col("_o.signup_date").alias("signup_date"))
    last_continued = F.max(F.when(F.col("_continues") & is_upsert & F.col("_effective"), version)).over(customer)
    first_day = F.min(F.when(is_upsert, F.col("day"))).over(customer)
    signup = (
        F.when(F.col("_latest").isNull(), first_day)
        .when(F.col("_continues") | (last_continued > F.col("_latest")), F.col("_o.signup_date"))
        .otherwise(F.col("_latest.signup_date"))
    )
    seq = seq.withColumn("_signup", signup)

    eff = seq.where(F.col("_effective"))
    ew = Window.partitionBy("customer_id").orderBy("day")
    eff = eff.withColumn("_next_day", F.lead("day").over(ew))
    new_rows = eff.where(is_upsert).select(
        "customer_id", "customer_name", "email",
        F.col("_signup").alias("signup_date"), "tier",
        F.col("day").alias("valid_from"), F.col("_next_day").alias("valid_to"),
        F.col("_next_day").isNull().alias("is_current"),
    )
    first_close = eff.groupBy("customer_id").agg(F.min("day").alias("_close"))
    closed = dim.join(first_close, "customer_id", "left").select(
        "customer_id", "customer_name", "email", "signup_date", "tier", "valid_from",
        F.when(F.col("is_current") & F.col("_close").isNotNull(), F.col("_close"))
        .otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(F.col("is_current") & F.col("_close").isNotNull(), F.lit(False))
        .otherwise(F.col("is_current")).alias("is_current"),
    )
    return closed.unionByName(new_rows)
