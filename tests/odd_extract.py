"""Generate a synthetic extract of edge cases: nulls, ties, duplicates and misspelled values."""

import hashlib
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from fleetpulse.queries.extract import TABLES
from fleetpulse.schemas import DEVICE_ATTRIBUTES
from tests.rows import NOW, make_arrow_table, as_line, delivery, june, make_json_line

_TICK = timedelta.resolution
_TENANTS = [
    *["isp_01"] * 8,
    *["isp_03"] * 3,
    "ISP_01",
    "isp_01 ",
    "",
    "a/b=c%2F",
    "größe",
    "007",
    None,
]
_DEVICES = [
    *["gw-00000000"] * 6,
    *["gw-1"] * 4,
    "gw-2",
    "gw-2 ",
    "\t",
    "😀",
    "￿",
    "",
    "  ",
    None,
]
_ATTRIBUTES = {
    "device_model": ["m1", "m1", "m1", "m2", None],
    "firmware_version": ["1.0", "1.0", "2.0", "2.0", "β", "", None],
    "geo_region": ["coast", "coast", "coast", "hills", None],
}
_EVENT_BASE_TIMES = [
    june(20),
    june(22, 23, 58),
    june(23),
    june(26, 23, 58),
    june(28, 23, 58),
    june(29),
]
_EDGE_CASE_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2025, 3, 9, 2, 30),
    NOW + timedelta(minutes=5),
    NOW + timedelta(minutes=5) + _TICK,
]
_INGEST_TIMES = [
    datetime(2024, 12, 31, 12),
    *(june(day) for day in (16, 21, 23, 24, 27, 29)),
    june(23) + _TICK,
    june(29, 23),
    june(29, 23, 30),
]
_READINGS = {
    "signal_strength_dbm": [
        *range(-81, -44, 3),
        -120,
        -80,
        -70,
        -65,
        -60,
        -50,
        0,
        1,
        -(2**31),
        None,
    ],
    "throughput_mbps_down": [*(7.25 * n for n in range(1, 14)), 0.0, -0.5, None],
    "throughput_mbps_up": [*(3.5 * n for n in range(1, 14)), 0.0, 900.0, -1.0, None],
    "connected_clients": [*range(16), 2**31 - 1, -1, None],
    "cpu_utilization_pct": [0.0, 12.5, 55.0, 90.0, 100.0, 140.0, -20.0, None],
    "memory_utilization_pct": [0.0, 30.0, 80.0, 100.0, 100.5, -1.0, None],
    "channel_utilization_pct_2g": [10.0, 70.0, None],
    "uptime_seconds": [0, 20, 10**6, 2**63 - 1, -5, None],
    "reboot_flag": [True, True, False, False, False, None],
    "error_codes": [[], [], None, [None], ["", "A"], ["A", "A", None, "a"], ["B", "A"]],
    "_source_file": ["one", "two", None],
}
# Deliberately malformed or unusual JSON lines.
_EDGE_CASE_LINES = [
    "",
    " \t",
    "{}",
    "plain text",
    "null",
    "17",
    make_json_line("cut")[:60],
    make_json_line("quoted", signal_strength_dbm="-60"),
    make_json_line("fraction", connected_clients=2.5),
    make_json_line("overflow", signal_strength_dbm=2**40),
    make_json_line("flag", reboot_flag="yes"),
    make_json_line("codes", error_codes="A"),
    make_json_line("clock", event_timestamp="yesterday"),
    make_json_line("offset", event_timestamp="2025-06-29T01:30:00+05:30"),
    make_json_line("escaped", device_model='a "b"\\\n '),
    make_json_line(
        "wider",
        wan_link="dsl",
        mesh_hops=2,
        channel_utilization_pct_6g=7,
        radio={"band": 6},
    ),
    make_json_line(
        "wider",
        wan_link=None,
        channel_utilization_pct_6g=7.5,
        **{"Device_ID": "x", "a.b c": True},
    ),
]


def _sample_fields(rng: Random, choices: dict) -> dict:
    return {name: rng.choice(options) for name, options in choices.items()}


def _generate_deliveries(rng: Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        typical_time = rng.choice(_EVENT_BASE_TIMES) + timedelta(
            seconds=60 * rng.randrange(12)
        )
        rows.append(
            delivery(
                rng.choice(
                    [
                        None,
                        "",
                        "hot",
                        "hot",
                        *(f"e{rng.randrange(count)}" for _ in range(8)),
                    ]
                ),
                rng.choice(_INGEST_TIMES),
                event_timestamp=(
                    rng.choice(_EDGE_CASE_TIMES)
                    if rng.random() < 0.06
                    else typical_time
                ),
                **_sample_fields(
                    rng,
                    {"tenant_id": _TENANTS, "device_id": _DEVICES}
                    | _ATTRIBUTES
                    | _READINGS,
                ),
            )
        )
    return rows + rng.sample(rows, count // 5)


def _generate_lines(rng: Random) -> list[dict]:
    directories = [
        "tenant_id=isp_01/event_date=2025-06-20",
        "tenant_id=a b/event_date=x",
        "tenant_id=",
        "loose",
    ]
    lines = [*map(as_line, _generate_deliveries(rng, 150)), *_EDGE_CASE_LINES * 3]
    rng.shuffle(lines)
    return [
        {
            "file_path": f"events/{directories[index % 4]}/events_{index % 8}.json",
            "line_no": index // 8 + 1,
            "arrived_at": june(29) if index % 8 >= 4 and index % 3 else june(28),
            "line_text": line,
        }
        for index, line in enumerate(lines)
    ]


def _generate_versions(rng: Random) -> list[dict]:
    timestamps = [
        datetime(1969, 1, 1),
        june(1),
        june(19),
        *_EVENT_BASE_TIMES[:4],
        june(20, 0, 5),
    ]
    key_choices = {
        "tenant_id": _TENANTS[:-1],
        "device_id": _DEVICES[:-1],
        "device_sk": ["sk"],
    }
    validity_choices = {
        "valid_from": timestamps,
        "valid_to": [*timestamps, None, None],
        "is_current": [True, False, False],
    }
    rows = [
        _sample_fields(rng, key_choices | validity_choices | _ATTRIBUTES)
        for _ in range(70)
    ]
    for row in rows:
        hash_input = "||".join(row[name] or "" for name in DEVICE_ATTRIBUTES)
        row["row_hash"] = hashlib.sha256(hash_input.encode()).hexdigest()
    return rows + rows[:5]


def _generate_control_tables(
    rng: Random, file_paths: list[str]
) -> dict[str, list[dict]]:
    timestamps = [
        june(1),
        june(28),
        june(29),
        june(29) + 1500 * _TICK,
        june(29, 23),
        june(29, 23, 30),
    ]
    outcome_choices = {
        "batch_id": ["run", "run", "Run", "", *file_paths],
        "layer": ["bronze", "bronze", "silver", "Gold"],
        "status": ["STARTED", "STARTED", "FAILED", "SUCCESS", "success"],
        "row_count": [0, 7, None],
        "completed_at": timestamps,
        "error_message": [None, "", "it's\nbad", "😀" * 1200],
    }
    attempt_choices = {
        "tenant_id": _TENANTS,
        "started_at": timestamps,
        "duration_ms": [5, 2**31 - 1, None],
    }
    attempts = [
        _sample_fields(
            rng,
            outcome_choices | attempt_choices | {"completed_at": [*timestamps, None]},
        )
        for _ in range(90)
    ]
    file_choices = {
        "table_name": ["silver", "Silver", ""],
        "partition_date": ["2025-06-20", None],
        "tenant_id": ["isp_01", "", None],
        "size_bytes": [0, 1, 2**26 - 1, 2**26, 3 * 2**30],
        "modified_at": timestamps,
        "removed_at": [None, None, None, june(23), june(23) - _TICK],
    }
    erasure_keys = [
        ("isp_01", "gw-1"),
        ("isp_01", "gw-1"),
        ("isp_01", "  "),
        ("", None),
        ("größe", None),
    ]
    return {
        "batch_control": attempts + attempts[:10],
        "batch_outcomes": [_sample_fields(rng, outcome_choices) for _ in range(90)],
        "table_files": [
            {"file_path": f"f{n}"} | _sample_fields(rng, file_choices)
            for n in range(120)
        ],
        "erasure_requests": [
            {
                "request_id": n,
                "tenant_id": tenant,
                "device_id": device,
                "requested_at": NOW,
            }
            for n, (tenant, device) in enumerate(erasure_keys)
        ],
        "tenants": [
            {"tenant_id": "isp_01", "sla_minutes": 2**31 - 1, "retention_days": 7},
            {"tenant_id": "isp_03", "sla_minutes": 0},
            {"tenant_id": "", "retention_days": 0},
            {"tenant_id": "absent", "sla_minutes": 5},
        ],
        "tenant_grants": [
            _sample_fields(
                rng,
                {
                    "reader_group": ["ops", "Ops", "", "none"],
                    "tenant_id": [*_TENANTS, "absent"],
                },
            )
            for _ in range(14)
        ],
    }


def write_edge_case_extract(output_dir: Path, seed: int = 1) -> None:
    """Generate every extract table and write it to `output_dir` as Parquet."""
    rng = Random(seed)
    lines = _generate_lines(rng)
    tables = {
        "raw_telemetry": _generate_deliveries(rng, 600),
        "landing_lines": lines,
        "device_dim": _generate_versions(rng),
        **_generate_control_tables(
            rng, sorted({row["file_path"] for row in lines})[:6]
        ),
    }
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables[name]), output_dir / f"{name}.parquet"
        )
