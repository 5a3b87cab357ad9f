"""The change-feed merge against a sequential, row-by-row application of the feed."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from retail_marts.operators import scd2
from retail_marts.sources.raw import RawTables

DIM = scd2.DIMENSION_COLUMNS


def _key(values):
    return tuple((v is not None, v) for v in values)


def brute_force_merge(dim_rows: list[dict], feed_rows: list[dict]) -> list[tuple]:
    feed = {
        (r["customer_id"], r["customer_name"], r["email"], r["tier"],
         r["change_type"].strip().lower(), r["updated_at"])
        for r in feed_rows
    }
    daily: dict[tuple, tuple] = {}
    for cid, name, email, tier, kind, ts in feed:
        if kind not in ("upsert", "delete"):
            continue
        day = ts.astimezone(dt.timezone.utc).date()
        order = _key((ts, kind == "delete", name, email, tier))
        best = daily.get((cid, day))
        if best is None or order > best[0]:
            daily[(cid, day)] = (order, kind, name, email, tier)
    rows = [dict(r) for r in dim_rows]
    by_customer: dict = {}
    for (cid, day), (_, kind, name, email, tier) in daily.items():
        by_customer.setdefault(cid, []).append((day, kind, name, email, tier))
    for cid, events in by_customer.items():
        for day, kind, name, email, tier in sorted(events, key=lambda e: e[0]):
            open_rows = [r for r in rows if r["customer_id"] == cid and r["is_current"] is True]
            latest = lambda some: max(
                some,
                key=lambda r: _key((r["valid_from"], r["tier"], r["email"], r["customer_name"], r["signup_date"])),
                default=None,
            )
            last = latest(open_rows)
            before = last or latest([r for r in rows if r["customer_id"] == cid])
            if kind == "upsert":
                if last is not None and (last["customer_name"], last["email"], last["tier"]) == (name, email, tier):
                    continue
                for r in open_rows:
                    r["valid_to"], r["is_current"] = day, False
                rows.append(dict(customer_id=cid, customer_name=name, email=email,
                                 signup_date=before["signup_date"] if before else day, tier=tier,
                                 valid_from=day, valid_to=None, is_current=True))
            else:
                for r in open_rows:
                    r["valid_to"], r["is_current"] = day, False
    return sorted((tuple(r[c] for c in DIM) for r in rows), key=_key)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_merge_matches_sequential_application(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    raw = RawTables(spark, folder)
    got = sorted((tuple(r) for r in scd2.scd2_customer_merge(raw.customers, raw.customer_updates).collect()),
                 key=_key)
    dim_rows = pq.read_table(os.path.join(folder, "raw_customers.parquet")).to_pylist()
    feed_rows = pq.read_table(os.path.join(folder, "raw_customer_updates.parquet")).to_pylist()
    expected = brute_force_merge(dim_rows, feed_rows)
    assert len(got) == len(expected)
    assert got == expected


def test_merge_edge_cases(spark):
    # Made-up rows for the test: a customer with two open rows, a delete, a re-open
    # after the delete, an unchanged upsert, and a brand-new customer.
    d = dt.date
    utc = dt.timezone.utc
    dim = spark.createDataFrame(
        [
            (1, "Ann", "a@x", d(2020, 1, 1), "gold", d(2020, 1, 1), None, True),
            (1, "Ann", "a@x", d(2020, 1, 1), "silver", d(2020, 6, 1), None, True),
            (2, "Bob", "b@x", d(2021, 1, 1), "bronze", d(2021, 1, 1), None, True),
            (4, "Dee", "d@x", d(2021, 1, 1), "bronze", d(2021, 1, 1), d(2022, 1, 1), True),
            (4, "Dee", "d@x", d(2021, 2, 2), "bronze", d(2025, 1, 4), d(2026, 1, 1), False),
            (5, "Eve", "e@x", d(2021, 3, 3), "gold", d(2021, 3, 3), d(2022, 1, 1), False),
        ],
        "customer_id long, customer_name string, email string, signup_date date, tier string, "
        "valid_from date, valid_to date, is_current boolean",
    )
    feed = spark.createDataFrame(
        [
            (1, "Ann", "a@x", "silver", " UPSERT", dt.datetime(2025, 1, 2, 10, tzinfo=utc)),
            (1, "Ann", "a@x", "gold", "upsert", dt.datetime(2025, 1, 3, 10, tzinfo=utc)),
            (1, "Ann", "a@x", "gold", "delete", dt.datetime(2025, 1, 4, 10, tzinfo=utc)),
            (1, "Ann", "a@x", "gold", "upsert", dt.datetime(2025, 1, 5, 10, tzinfo=utc)),
            (3, "Cy", None, None, "upsert", dt.datetime(2025, 1, 6, 23, 59, tzinfo=utc)),
            (3, "Cy", None, "gold", "upsert", dt.datetime(2025, 1, 6, 1, tzinfo=utc)),
            (2, "Bob", "b@x", "gold", "rename", dt.datetime(2025, 1, 7, 1, tzinfo=utc)),
            (4, "Dee", "d@x", "gold", "upsert", dt.datetime(2025, 1, 2, 1, tzinfo=utc)),
            (4, "Dee", "d@x", "gold", "delete", dt.datetime(2025, 1, 3, 1, tzinfo=utc)),
            (4, "Dee", "d@x", "gold", "upsert", dt.datetime(2025, 1, 5, 1, tzinfo=utc)),
            (5, "Eve", "e@x", "gold", "upsert", dt.datetime(2025, 1, 5, 1, tzinfo=utc)),
        ],
        "customer_id long, customer_name string, email string, tier string, change_type string, "
        "updated_at timestamp",
    )
    got = sorted((tuple(r) for r in scd2.scd2_customer_merge(dim, feed).collect()), key=_key)
    expected = brute_force_merge(
        [r.asDict() for r in dim.collect()],
        [dict(r.asDict(), updated_at=r["updated_at"].replace(tzinfo=utc)) for r in feed.collect()],
    )
    assert got == expected
    current = [r for r in got if r[-1]]
    assert {(r[0], r[4]) for r in current} == {(1, "gold"), (2, "bronze"), (3, None), (4, "gold"), (5, "gold")}
