"""Test helper: land rows as files the way an upstream writer would.

Each delivery becomes one file, written under a temporary name, given the
delivery's arrival time as its modification time, then renamed into the watched
folder.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq


def _nanos(t: dt.datetime) -> int:
    """Exact epoch nanoseconds (float seconds would round some milliseconds down)."""
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000_000 + delta.microseconds * 1_000


def land_parquet(folder: str, rows: list[dict], schema: pa.Schema, arrived: dt.datetime) -> str:
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(os.path.dirname(folder.rstrip("/")), f".landing-{uuid.uuid4().hex}")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), tmp)
    ns = _nanos(arrived)
    os.utime(tmp, ns=(ns, ns))
    final = os.path.join(folder, f"delivery-{uuid.uuid4().hex}.parquet")
    os.rename(tmp, final)
    return final


def land_text(folder: str, name: str, lines: list[str], arrived: dt.datetime) -> str:
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(os.path.dirname(folder.rstrip("/")), f".landing-{uuid.uuid4().hex}")
    with open(tmp, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    ns = _nanos(arrived)
    os.utime(tmp, ns=(ns, ns))
    final = os.path.join(folder, name)
    os.rename(tmp, final)
    return final
