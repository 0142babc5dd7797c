"""Build small landing files for tests: a few made-up trips per file, written with pyarrow."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

TS = pa.timestamp("us", tz="UTC")

YELLOW_TYPES = [
    ("VendorID", pa.int32()), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
    ("passenger_count", pa.int64()), ("trip_distance", pa.float64()), ("RatecodeID", pa.int64()),
    ("store_and_fwd_flag", pa.string()), ("PULocationID", pa.int32()), ("DOLocationID", pa.int32()),
    ("payment_type", pa.int64()), ("fare_amount", pa.float64()), ("extra", pa.float64()),
    ("mta_tax", pa.float64()), ("tip_amount", pa.float64()), ("tolls_amount", pa.float64()),
    ("improvement_surcharge", pa.float64()), ("total_amount", pa.float64()),
    ("congestion_surcharge", pa.float64()), ("Airport_fee", pa.float64()),
]

GREEN_TYPES = [
    ("VendorID", pa.int32()), ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", pa.string()), ("RatecodeID", pa.int64()), ("PULocationID", pa.int32()),
    ("DOLocationID", pa.int32()), ("passenger_count", pa.int64()), ("trip_distance", pa.float64()),
    ("fare_amount", pa.float64()), ("extra", pa.float64()), ("mta_tax", pa.float64()),
    ("tip_amount", pa.float64()), ("tolls_amount", pa.float64()), ("ehail_fee", pa.float64()),
    ("improvement_surcharge", pa.float64()), ("total_amount", pa.float64()), ("payment_type", pa.int64()),
    ("trip_type", pa.int64()), ("congestion_surcharge", pa.float64()),
]


def drifted(types, renames=None):
    """The January drift: VendorID BIGINT, passenger_count DOUBLE, optional renames."""
    renames = renames or {}
    out = []
    for name, t in types:
        if name == "VendorID":
            t = pa.int64()
        elif name == "passenger_count":
            t = pa.float64()
        out.append((renames.get(name, name), t))
    return out


def utc(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def trip(prefix: str, vendor, passengers, amount, pickup, secs, **extra) -> dict:
    """One made-up trip; dropoff is pickup plus ``secs`` (NULL when either is NULL)."""
    pu = utc(pickup) if pickup else None
    do = pu + dt.timedelta(seconds=secs) if (pu is not None and secs is not None) else None
    row = {
        "VendorID": vendor,
        f"{prefix}_pickup_datetime": pu,
        f"{prefix}_dropoff_datetime": do,
        "passenger_count": passengers,
        "total_amount": amount,
    }
    row.update(extra)
    return row


def write_file(path: str, types, rows: list[dict], mtime: float | None = None) -> str:
    """Write rows with the given column types; unlisted columns are typed NULLs."""
    arrays = []
    for name, t in types:
        values = [r.get(name) for r in rows]
        if pa.types.is_integer(t):
            values = [None if v is None else int(v) for v in values]
        elif pa.types.is_floating(t):
            values = [None if v is None else float(v) for v in values]
        arrays.append(pa.array(values, type=t))
    table = pa.Table.from_arrays(arrays, names=[n for n, _ in types])
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path
