"""The sales loader equals loading deliveries one by one, also if it is stopped in between."""

import contextlib
import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from mentionlens.plans.sales import SalesLoader
from mentionlens.sources import tables
from mentionlens.sources.tables import read_table


def brute_force(rows):
    """Deliveries in date order; watermark admission; upsert by sale_id."""
    target, mark, loaded = [], None, False
    for d in sorted({r["delivered_at"].date() for r in rows}):
        batch = [r for r in rows if r["delivered_at"].date() == d]
        if not loaded:
            admitted = batch
        elif mark is None:
            admitted = []
        else:
            admitted = [r for r in batch if r["sale_date"] is not None and r["sale_date"] > mark]
        ids = {r["sale_id"] for r in admitted}
        target = [t for t in target if t["sale_id"] not in ids] + admitted
        if admitted or not loaded:
            dates = [t["sale_date"] for t in target if t["sale_date"] is not None]
            mark = max(dates) if dates else None
        loaded = True
    return sorted((r["sale_id"], r["sale_date"], r["quantity"]) for r in target)


def _loaded(spark, df):
    loader = SalesLoader(spark, tempfile.mkdtemp(prefix="stg-sales-"))
    out = loader.load_all(df)
    return loader, sorted((r["sale_id"], r["sale_date"], r["quantity"]) for r in out.collect())


def test_made_up_corrections_and_late_rows(spark):
    rows = [
        (1, 1, 10, date(2025, 1, 1), 2, 1.5, datetime(2025, 1, 2, 6)),
        (2, 1, 11, date(2025, 1, 2), 1, 2.0, datetime(2025, 1, 3, 6)),
        (3, 2, 10, date(2025, 1, 1), 4, 1.0, datetime(2025, 1, 3, 7)),    # late: below the watermark
        (1, 1, 10, date(2025, 1, 4), 5, 1.5, datetime(2025, 1, 5, 6)),    # correction that moves the date
        (4, 3, 12, None, 1, 1.0, datetime(2025, 1, 5, 7)),                # no sale date: not admitted
        (5, 3, 12, date(2025, 1, 5), None, None, datetime(2025, 1, 6, 6)),
        (5, 3, 12, date(2025, 1, 5), None, None, datetime(2025, 1, 6, 6)),  # repeat in one batch: both stay
    ]
    df = spark.createDataFrame(rows, "sale_id bigint, customer_id bigint, product_id bigint, sale_date date, "
                                     "quantity int, price double, delivered_at timestamp_ntz")
    want = brute_force([r.asDict() for r in df.collect()])
    assert _loaded(spark, df)[1] == want


def test_landed_feed_and_replay(spark, sf0001):
    feed = read_table(spark, sf0001, "sales_feed")
    want = brute_force([r.asDict() for r in feed.collect()])
    loader, got = _loaded(spark, feed)
    assert got == want
    again = sorted((r["sale_id"], r["sale_date"], r["quantity"]) for r in loader.load_all(feed).collect())
    assert again == want
    assert feed.where(F.col("sale_id").isNull()).count() == 0


def test_a_stopped_load_goes_on_after_its_last_delivery(spark, sf0001, monkeypatch):
    feed = read_table(spark, sf0001, "sales_feed").where("delivered_at < '2025-02-10'").persist()
    rows = [r.asDict() for r in feed.collect()]
    days = sorted({r["delivered_at"].date() for r in rows})
    loader, commit = SalesLoader(spark, tempfile.mkdtemp(prefix="stg-sales-")), tables.commit
    for stop in (1, 9, len(days)):
        left = stop - (tables.current_manifest(spark, loader.table) or tables.Manifest(None)).number

        def stopping(*args):
            nonlocal left
            if not left:
                raise InterruptedError
            left -= 1
            return commit(*args)

        monkeypatch.setattr(tables, "commit", stopping)
        with contextlib.suppress(InterruptedError):
            loader.load_all(feed)
        got = sorted((r["sale_id"], r["sale_date"], r["quantity"]) for r in loader.read().collect())
        assert got == brute_force([r for r in rows if r["delivered_at"].date() <= days[stop - 1]])
    assert tables.current_manifest(spark, loader.table).number == len(days)  # one change for each delivery
