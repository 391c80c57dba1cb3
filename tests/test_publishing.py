"""The daily job and its sinks: round trips, corrections, rejected and emptied days, restarts, CSV input."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from builders import DAY, adjustment, day_files, landing, sale, stock
from stocktally.plans.context import Reconciliation

D1, D2 = DAY, DAY + dt.timedelta(days=1)


def _files(d2_ok=True):
    tricky = 'Mug, "large"\nline two'  # a made-up name with a comma, quotes and a newline
    d1 = day_files(
        [sale("SO-1", "S1", 4, "2.50", name=tricky), sale("SO-2", "S2", 1, "1.00")],
        [stock("S1", 3, 0, 0, 0), stock("S2", 9, 0, 8, 7)],
        [adjustment("A-1", "S1", 1, "No", reason="Found, later")],
        day=D1,
    )
    d2 = day_files(
        [sale("SO-3", "S1", 1, "1.00" if d2_ok else "oops")],
        [stock("S1", 0, 0, -1, -1)],
        day=D2,
    )
    return d1 + d2


def _logs(df):
    return {r["business_date"]: r.asDict() for r in df.collect()}


def test_price_too_large_to_stage_rejects_the_day(spark):
    files = day_files([sale("SO-1", "S1", 1, "2000000000000")], [stock("S1", 1, 0, 0, 0)])
    (day,) = Reconciliation(landing(spark, files)).days.collect()
    assert (day["accepted"], day["violation_count"]) == (False, 1)
