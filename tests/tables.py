"""Build small input tables for tests, in the library's schemas."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from eventide.sources.tables import SCHEMAS

# Event times in the small cases are offsets from this instant (epoch ms).
BASE_MS = 1_750_000_200_000
ARRIVAL0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def arrival(i: int) -> dt.datetime:
    """Arrival time of the i-th row: one second apart, in row order."""
    return ARRIVAL0 + dt.timedelta(seconds=i)


def write_tables(spark, root: str, **tables: list[tuple]) -> str:
    """Write each named table (rows as tuples in schema order) under a new folder."""
    folder = os.path.join(root, f"tables-{uuid.uuid4().hex[:8]}")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def clicks(events: list[tuple[str, str, int | None]], user_ids: dict[str, int] | None = None) -> list[tuple]:
    """click_events rows from (user, url, offset ms) in arrival order."""
    rows = []
    for i, (user, url, offset) in enumerate(events):
        ts = None if offset is None else BASE_MS + offset
        uid = (user_ids or {}).get(user, 1)
        rows.append((i + 1, uid, user, url, ts, 0, arrival(i)))
    return rows
