"""Helpers for building small test inputs. All tenants, devices and readings are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetpulse.schemas import BRONZE, EVENT, Schema, to_ddl
from fleetpulse.sources.landing import LandingZone
from fleetpulse.sources.table import Table

NOW = datetime(2025, 6, 30)
HOUR = timedelta(hours=1)

_VALID_EVENT = {
    "event_id": "e1",
    "tenant_id": "north",
    "device_id": "gw-1",
    "device_model": "m1",
    "firmware_version": "1.0",
    "event_timestamp": datetime(2025, 6, 20, 9),
    "signal_strength_dbm": -55,
    "throughput_mbps_down": 100.0,
    "throughput_mbps_up": 50.0,
    "connected_clients": 4,
    "cpu_utilization_pct": 10.0,
    "memory_utilization_pct": 30.0,
    "reboot_flag": False,
    "error_codes": [],
    "geo_region": "coast",
}


def june(day: int, *time_parts: int) -> datetime:
    """Return a datetime in June 2025, the month leading up to `NOW`."""
    return datetime(2025, 6, day, *time_parts)


def delivery(
    event_id: str | None = "e1", ingested: datetime = june(25), **overrides
) -> dict:
    """Build a valid bronze row with a health score of 78, then apply `overrides`."""
    ingest_metadata = {
        "_ingest_timestamp": ingested,
        "_ingest_date": str(ingested.date()),
        "_source_file": "f",
    }
    return _VALID_EVENT | ingest_metadata | {"event_id": event_id} | overrides


def make_json_line(event_id: str | None = "e1", **overrides) -> str:
    """Serialize the default event, with `overrides` applied, as a landing zone JSON line."""
    return json.dumps(
        _VALID_EVENT | {"event_id": event_id} | overrides, default=datetime.isoformat
    )


def as_line(row: Mapping) -> str:
    """Serialize the event columns of a bronze row as a landing zone JSON line."""
    return make_json_line(**{name: row.get(name) for name in EVENT})


def make_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema. Missing keys become nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(to_ddl(schema))
    )


def bronze(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, BRONZE, rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns`, sorted with nulls first. Return scalars for one column, otherwise tuples."""
    rows = map(tuple, df.selectExpr(*columns).collect())
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def data_files(table: Table, subdir: str = "") -> set[Path]:
    """Return the Parquet files on disk for a table or one of its subdirectories."""
    return set(Path(table.path.removeprefix("file:"), subdir).rglob("*.parquet"))


class LandingFolder(LandingZone):
    """A landing zone that tests can write input files to."""

    def put(self, name: str, *lines: str, tenant: str = "north") -> None:
        path = Path(
            self.path, f"tenant_id={tenant}", "event_date=2025-06-20", f"{name}.json"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


class SimulatedFailure(OSError):
    """A failure injected by a test."""


@contextmanager
def outage(table: Table, method: str, *, after: bool = False) -> Iterator[None]:
    """Inject a failure into a method of `table` and assert that the block raises it.

    The failure is raised before the method runs, or once it completes if `after` is true.
    """
    original_method = getattr(Table, method)

    def inject_failure(self: Table, *args, **kwargs):
        if self.path != table.path:
            return original_method(self, *args, **kwargs)
        if after:
            original_method(self, *args, **kwargs)
        raise SimulatedFailure(f"{method} was interrupted")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Table, method, inject_failure)
        yield
