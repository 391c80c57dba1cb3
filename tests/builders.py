"""Build small landing tables from Python rows for tests.

All files, SKUs, names and figures built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from stocktally.contracts import BY_SOURCE, EXTRACTS
from stocktally.sources.landing import Landing

DAY = dt.date(2025, 3, 3)

FILE_SCHEMA = (
    "file_id bigint, file_name string, source string, feed string, business_date date, "
    "revision int, header string, byte_count bigint, arrived_at timestamp_ntz"
)


@dataclass
class File:
    """One delivered extract file and its records (dicts of column -> text)."""

    source: str
    records: list[dict] = field(default_factory=list)
    business_date: dt.date = DAY
    feed: str = "fd000"
    revision: int = 1
    header: str | None = "default"
    arrived_at: dt.datetime | None = None
    file_id: int | None = None


def sale(order_id, sku, qty, price, status="Completed", name=None, channel="Online", date=None):
    return {
        "order_id": order_id,
        "order_date": date or DAY.isoformat(),
        "sku": sku,
        "product_name": name or f"Product {sku}",
        "quantity_sold": str(qty),
        "unit_price": str(price),
        "channel": channel,
        "status": status,
    }


def stock(sku, opening, received, system, count, name=None, date=None):
    return {
        "snapshot_date": date or DAY.isoformat(),
        "sku": sku,
        "product_name": name or f"Product {sku}",
        "opening_stock": str(opening),
        "received_qty": str(received),
        "system_closing_stock": str(system),
        "warehouse_count": str(count),
    }


def adjustment(adjustment_id, sku, qty, posted="Yes", reason="Recount", date=None):
    return {
        "adjustment_id": adjustment_id,
        "adjustment_date": date or DAY.isoformat(),
        "sku": sku,
        "adjustment_qty": str(qty),
        "reason": reason,
        "posted_to_erp": posted,
    }


def day_files(sales=(), stocks=(), adjustments=(), day=DAY, feed="fd000", revision=1):
    """The three extract files of one feed and day."""
    return [
        File("sales_orders", list(sales), day, feed, revision),
        File("inventory_snapshot", list(stocks), day, feed, revision),
        File("warehouse_adjustments", list(adjustments), day, feed, revision),
    ]


def landing(spark: SparkSession, files: list[File]) -> Landing:
    """Landing tables holding ``files``; record numbers start at 2 (the header is line 1)."""
    file_rows = []
    records = {e.table: [] for e in EXTRACTS}
    next_id = 1
    for i, f in enumerate(files):
        extract = BY_SOURCE[f.source]
        file_id = f.file_id if f.file_id is not None else next_id
        next_id = max(next_id, file_id) + 1
        header = ",".join(extract.columns) if f.header == "default" else f.header
        names = set() if header is None else set(header.lstrip("\ufeff").split(","))
        arrived = f.arrived_at or dt.datetime.combine(
            f.business_date + dt.timedelta(days=1), dt.time(2, 0)
        ) + dt.timedelta(minutes=i, hours=24 * (f.revision - 1))
        file_rows.append(
            (
                file_id,
                f"{f.source}_{f.feed}_{f.business_date:%Y%m%d}_r{f.revision}.csv",
                f.source,
                f.feed,
                f.business_date,
                f.revision,
                header,
                0 if header is None else 100 + 50 * len(f.records),
                arrived,
            )
        )
        for n, rec in enumerate(f.records, start=2):
            row = [file_id, n] + [rec.get(c) if c in names else None for c in extract.columns]
            records[extract.table].append(tuple(row))
    schemas = {
        e.table: "file_id bigint, record_no bigint, " + ", ".join(f"{c} string" for c in e.columns)
        for e in EXTRACTS
    }
    return Landing(
        files=spark.createDataFrame(file_rows, FILE_SCHEMA),
        **{t: spark.createDataFrame(rows, schemas[t]) for t, rows in records.items()},
    )


def by_sku(df) -> dict:
    return {r["sku"]: r.asDict() for r in df.collect()}
