"""Builders for the test Spark session and small synthetic tables. Unspecified columns get neutral defaults."""

from __future__ import annotations

import io
import json
import re
import urllib.error
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType, StructType, TimestampNTZType

from sensorlake import schemas
from sensorlake.functions.times import DAY, MINUTE
from sensorlake.session import CHECKPOINT_DIR_KEY, build_session
from sensorlake.sources.transport import HttpTransport

NOW = datetime(2025, 3, 12, 18)


def create_local_session(base_dir: Path) -> SparkSession:
    """Get or create a local session. Its time zone observes daylight saving, which must not affect any result."""
    session = SparkSession.getActiveSession() or build_session(
        "local[*]",
        {
            CHECKPOINT_DIR_KEY: str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def time(text: str) -> datetime:
    return datetime.fromisoformat(text)


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if a single column is requested."""
    collected = [
        tuple(row[name] for name in columns or rows.columns) for row in rows.collect()
    ]
    return [row[0] for row in collected] if len(columns) == 1 else collected


def sorted_values(rows: DataFrame, *columns: str) -> list:
    """Like `values`, sorted with nulls first."""

    def nulls_first_key(row: object) -> list[tuple]:
        return [
            (value is not None, value)
            for value in ((row,) if len(columns) == 1 else row)
        ]

    return sorted(values(rows, *columns), key=nulls_first_key)


def make_reading(
    created_at: datetime | str = NOW,
    field1: object = None,
    channel_id: int = 1,
    **overrides: object,
) -> dict:
    return {
        "created_at": created_at,
        "field1": field1,
        "channel_id": channel_id,
        **overrides,
    }


def make_reading_series(
    field_values: Iterable,
    channel_id: int = 1,
    step: timedelta = MINUTE,
    start: datetime = NOW - DAY,
) -> list:
    """Build evenly spaced readings with the given `field1` values."""
    return [
        make_reading(start + index * step, value, channel_id)
        for index, value in enumerate(field_values)
    ]


def make_entry(
    entry_id: object, created_at: object = "2025-03-12T17:00:00Z", **overrides: object
) -> dict:
    return {"entry_id": entry_id, "created_at": created_at, **overrides}


def make_poll(
    *entries: object, channel_id: int = 1, info: dict | None = None, **overrides: object
) -> dict:
    info = {"name": "Greenhouse"} if info is None else info
    bodies = {
        "info_body": json.dumps(info),
        "feed_body": json.dumps({"channel": info, "feeds": entries}),
    }
    return {
        "channel_id": channel_id,
        "info_status": 200,
        "feed_status": 200,
        **bodies,
        **overrides,
    }


def make_fake_transport(
    feeds: Mapping[int, list[dict]], call_log: Path | None = None
) -> HttpTransport:
    """Build an offline transport that serves each channel's entries and logs every requested URL to `call_log`."""

    def open_url(url: str, timeout: float) -> io.BytesIO:
        if call_log:
            with call_log.open("a") as log:
                log.write(f"{url}\n")
        channel_id, endpoint = re.search(r"/channels/(\d+)(.*)\.json", url).groups()
        if (entries := feeds.get(int(channel_id))) is None:
            raise urllib.error.HTTPError(url, 404, "not found", {}, None)
        if endpoint.startswith("/fields/"):
            selected_keys = ("entry_id", "created_at", f"field{endpoint[-1]}")
            entries = [
                {key: entry.get(key) for key in selected_keys} for entry in entries
            ]
        payloads = {
            "": {"name": "Greenhouse"},
            "/feeds/last": entries[-1] if entries else -1,
        }
        response = io.BytesIO(
            json.dumps(payloads.get(endpoint, {"feeds": entries})).encode()
        )
        response.status = 200
        return response

    return HttpTransport("https://sensors.invalid", open_url=open_url)


class DataFrameBuilder:
    """Builds DataFrames with the library's schemas from dictionaries. IDs auto-increment from 1 unless specified."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def frame(
        self, schema: StructType | str, rows: Iterable[Mapping | tuple]
    ) -> DataFrame:
        schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
        records = (
            (
                row
                if isinstance(row, Mapping)
                else dict(zip(schema.names, row, strict=True))
            )
            for row in rows
        )
        typed_records = [
            {
                name: _coerce_value(value, schema[name].dataType)
                for name, value in row.items()
            }
            for row in records
        ]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(typed_records, to_arrow_schema(schema)), schema
        )

    def table(self, name: str, *rows: Mapping, **defaults: object) -> DataFrame:
        schema = schemas.TABLES[name]
        return self.frame(
            schema,
            (
                {schema.names[0]: row_id, **defaults, **row}
                for row_id, row in enumerate(rows, 1)
            ),
        )

    def readings(self, *rows: Mapping) -> DataFrame:
        return self.table(
            "readings",
            *({"entry_id": entry_id, **row} for entry_id, row in enumerate(rows, 1)),
        )

    def channels(self, *rows: Mapping | int) -> DataFrame:
        records = (
            row if isinstance(row, Mapping) else {"channel_id": row} for row in rows
        )
        return self.table(
            "channels", *records, channel_name="Greenhouse", is_active=True
        )

    def polls(self, *rows: Mapping) -> DataFrame:
        return self.table(
            "polls", *rows, run_at=ago(minutes=15), polled_at=ago(minutes=14)
        )

    def roster(self, *rows: Mapping | int) -> DataFrame:
        records = (
            row if isinstance(row, Mapping) else {"channel_id": row} for row in rows
        )
        return self.table("roster", *records, enabled=True)

    def pairs(self, *channel_pairs: tuple[int, int]) -> DataFrame:
        return self.frame(
            schemas.CHANNEL_PAIRS,
            ((pair_id, *pair) for pair_id, pair in enumerate(channel_pairs, 1)),
        )


def _coerce_value(value: object, data_type: DataType) -> object:
    if isinstance(data_type, TimestampNTZType) and isinstance(value, str):
        return time(value)
    return (
        Decimal(str(value))
        if isinstance(data_type, DecimalType) and value is not None
        else value
    )
