"""Products that carry the assortment, and products that lead customers on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.session import written

# Products whose gains are followed from round to round, and the most combinations of candidates that the
# driver looks at in a round. So many as SURELY_FEW candidates can't have more.
CANDIDATES = 200_000
COMBINATIONS = 1 << 20
SURELY_FEW = 20


def next_products(
    combinations: pa.ListArray, counts: np.ndarray, products: np.ndarray, best_other: tuple[int, int] | None, wanted: int
) -> list[tuple[int, int]]:
    """(product, new baskets) of the next products in greedy order, until ``wanted`` baskets are added.

    ``combinations`` lists which of ``products`` are in a basket, and ``counts`` how many such
    baskets there are. ``best_other`` (negative gain, product) is the best of all other products. Its gain may have
    shrunk since it was counted but can't have grown, so a candidate that is better than it was is best of all.
    """
    ids, left = np.sort(products), counts.copy()
    sizes = combinations.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    place = np.searchsorted(ids, combinations.flatten().to_numpy())
    owner = np.repeat(np.arange(len(sizes)), sizes)
    holders = owner[np.argsort(place, kind="stable")]
    ends = np.cumsum(np.bincount(place, minlength=len(ids)))
    gains = np.zeros(len(ids), np.int64)
    np.add.at(gains, place, left[owner])
    taken: list[tuple[int, int]] = []
    while wanted > 0:
        n = int(gains.argmax())  # the first of several, which has the smallest id
        gain, product = int(gains[n]), int(ids[n])
        if gain == 0 or (best_other and best_other < (-gain, product)):
            break
        taken.append((product, gain))
        wanted -= gain
        covered = holders[ends[n - 1] if n else 0 : ends[n]]
        covered = covered[left[covered] > 0]
        size = sizes[covered]
        members = np.arange(size.sum()) + np.repeat(starts[covered] - (np.cumsum(size) - size), size)
        np.subtract.at(gains, place[members], np.repeat(left[covered], size))
        left[covered] = 0
    return taken


def uncovered(baskets: DataFrame, chosen: np.ndarray, only: np.ndarray | None = None) -> DataFrame:
    """The baskets without a ``chosen`` product; with ``only``, just these of their products, where there are any."""
    if only is None and not len(chosen):
        return baskets
    chosen, only = np.sort(chosen), None if only is None else np.sort(only)

    def is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
        if not len(ordered):
            return np.zeros(len(values), bool)
        return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            owner, values = np.repeat(np.arange(len(sizes)), sizes), column.flatten().to_numpy()
            covered = np.zeros(len(sizes), bool)
            covered[owner[is_in(values, chosen)]] = True
            keep = ~covered[owner]
            if only is not None:
                keep &= is_in(values, only)
            sizes = np.bincount(owner[keep], minlength=len(sizes))
            offsets = np.concatenate([[0], np.cumsum(sizes[sizes > 0])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, values[keep])], ["products"])

    return baskets.mapInArrow(run, "products array<long>")


def core_assortment(sales: DataFrame, share: float = 0.8) -> DataFrame:
    """The products that, chosen greedily, soonest take part in ``share`` of all baskets.

    Next comes always the product in the most baskets without a chosen one, the smaller id if several tie.
    In each round the gains of the leading products are counted anew, and those of all products once few of
    these still lead. The best are looked at closely: their combinations in baskets tell how each choice lowers the
    others' gains, and many products can be chosen before the next count. A basket is one row, so that a round
    shuffles counts and no baskets. Those left are written anew only when they have become half as many.
    """
    spark = sales.sparkSession
    lines = sales.select("transaction_id", "product_id").dropna()
    baskets = lines.groupBy("transaction_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    stored = written(baskets.select("products"), "core_assortment")
    total = in_store = stored.count()
    # The least whole number of baskets whose share, as a double, is large enough.
    needed = next((n for n in range(max(0, int(share * total) - 1), total + 1) if total and n / total >= share), 0)
    chosen: list[tuple[int, int]] = []
    covered = 0
    since_stored = np.array([], np.int64)
    followed, best_left_out = None, None
    # How many baskets the candidates of a round may be in, all added up.
    reach = 4 * COMBINATIONS
    while covered < needed:
        sold = uncovered(stored, since_stored, followed).select(F.explode("products").alias("product_id"))
        gains = sold.groupBy("product_id").agg(F.count(F.lit(1)).alias("gain"))
        best = gains.orderBy(F.desc("gain"), "product_id").limit(CANDIDATES + 1).toArrow()
        products, gain = best["product_id"].to_numpy(), best["gain"].to_numpy()
        if followed is None:
            best_left_out = (-int(gain[-1]), int(products[-1])) if len(products) > CANDIDATES else None
            products, gain = products[:CANDIDATES], gain[:CANDIDATES]
            followed, leading = products, len(products)
        else:
            leading = int((gain > -best_left_out[0]).sum()) if best_left_out else len(products)
            if best_left_out and 4 * leading < len(followed):
                followed = None
                continue
        held = np.cumsum(gain)
        while True:
            size = min(leading, max(SURELY_FEW, int(np.searchsorted(held, reach))))
            combinations = uncovered(stored, since_stored, products[:size]).groupBy("products").agg(F.count(F.lit(1)).alias("baskets"))
            rows = combinations.limit(COMBINATIONS + 1).toArrow().combine_chunks()
            if len(rows) <= COMBINATIONS:
                break
            reach = int(held[size - 1]) // 2
        # Combinations grow faster than the baskets they are in, about as pairs do.
        reach = int(held[size - 1] * (0.7 * COMBINATIONS / len(rows)) ** 0.5)
        others = [(-int(gain[size]), int(products[size]))] if size < len(products) else []
        other = min(others + [best_left_out] if best_left_out else others, default=None)
        lists = rows["products"].combine_chunks()
        taken = next_products(lists, rows["baskets"].to_numpy(), products[:size], other, needed - covered)
        chosen += taken
        covered += sum(gain for _, gain in taken)
        since_stored = np.concatenate([since_stored, np.array([p for p, _ in taken], np.int64)])
        if covered < needed and 2 * (total - covered) <= in_store:
            stored = written(uncovered(stored, since_stored), "core_assortment")
            in_store, since_stored = total - covered, np.array([], np.int64)
    ids, new = np.array(chosen, np.int64).reshape(-1, 2).T
    upto = np.cumsum(new)
    columns = {
        "position": np.arange(1, len(ids) + 1),
        "product_id": ids,
        "new_baskets": new,
        "covered_baskets": upto,
        "covered_share": upto / max(1, total),
    }
    return spark.createDataFrame(pa.table(columns))


def product_influence(sales: DataFrame, follow: float = 0.85, error: float = 1e-7) -> DataFrame:
    """How much each product leads customers on to further purchases, itself influential ones above all.

    Every product bought on a day credits the products of the customer's previous day of purchase, in
    equal parts. A product's influence is a small equal share, plus ``follow`` times what
    the products that credit it pass on. Influence passes through days of purchase, not through pairs of products, so a
    customer who buys very many products costs one row for each. It is repeated until no
    influence changes by more than ``error`` of itself.
    """
    bought = sales.where("quantity > 0").select("customer_id", "product_id", F.col("sale_date").alias("day")).dropna().distinct()
    bought = written(bought, "product_influence")
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = bought.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("products"))
    days = written(days.withColumn("before", F.lag("day").over(by_day)).withColumn("next_products", F.lead("products").over(by_day)), "product_influence")
    lines = bought.join(days, ["customer_id", "day"])
    # What a product gives goes to the previous day; what it gets comes from the next day to its own.
    gives = written(lines.where("before is not null").select("customer_id", F.col("before").alias("day"), "product_id"), "product_influence")
    gets = written(lines.where("next_products is not null").select("customer_id", "day", "product_id", "products"), "product_influence")
    credit = lines.groupBy("product_id").agg(F.coalesce(F.sum(F.col("next_products") / F.col("products")), F.lit(0.0)).alias("credit"))
    given = gives.groupBy("product_id").agg(F.count(F.lit(1)).alias("given"))
    products = written(credit.join(given, "product_id", "left"), "product_influence")
    count = products.count()
    now = products.withColumn("influence", F.lit(1.0 / max(1, count)))
    while count:
        silent = now.where("given is null").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).first()[0]
        passed = now.where("given is not null").select("product_id", (F.col("influence") / F.col("given")).alias("passed"))
        to_day = gives.join(passed, "product_id").groupBy("customer_id", "day").agg(F.sum("passed").alias("passed"))
        received = gets.join(to_day, ["customer_id", "day"]).groupBy("product_id").agg(F.sum(F.col("passed") / F.col("products")).alias("received"))
        new = (1 - follow) / count + follow * (F.coalesce("received", F.lit(0.0)) + silent / count)
        step = now.join(received, "product_id", "left").withColumn("new", new)
        step = written(step.withColumn("change", F.abs(F.col("new") / F.col("influence") - 1)).drop("influence", "received"), "product_influence")
        now = step.withColumnRenamed("new", "influence")
        if step.agg(F.max("change")).first()[0] <= error:
            break
    return now.select("product_id", "credit", "influence")
