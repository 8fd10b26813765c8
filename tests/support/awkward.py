"""Generators for a small synthetic dataset with many ties, boundary values and malformed rows."""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.builders import create_arrow_table
from voltrail.functions.times import utc
from voltrail.schema import ALERT_NAMES, MEASURES
from voltrail.sources.tables import TABLE_SCHEMAS, table_path

DEVICES = [
    "unit-1",
    "unit-1",
    "unit-1",
    "unit-2",
    "UNIT-2",
    "unit2 ",
    "",
    " -",
    "ünit-😀",
    None,
]
STATUSES = ["operational"] * 4 + ["fault"] * 3 + ["maintenance", "FAULT", "", None]
ALERTS = [*ALERT_NAMES, "lüfter", "\uffff", "😀", 'say "hi" \\', "", None]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, -999.0, 0.0, -0.0, 6553.5]
TEMPERATURES = [30.1, 33.0, 33.1, 35.0, 35.1, 36.2, 41.0]

# Reading sequences start just before the time boundaries where queries filter, split or reset.
STARTS = [
    utc(1969, 12, 31, 23, 20),
    utc(2024, 12, 30, 23, 30),
    utc(2024, 12, 31, 15),
    utc(2024, 12, 31, 23, 30),
    utc(2025, 1, 1, 11, 30),
    utc(2025, 1, 2, 5, 45),
    utc(2025, 1, 2, 11, 30),
    utc(2025, 1, 2, 23, 20),
]
STEPS_SECONDS = [0, 10, 30, 30, 60, 60, 60, 60, 60, 60, 120, 300]
PAUSES_SECONDS = [120.000001, 299.999999, 300.000001, 600, 900, 900.000001, 3600, 7200]
DELAYS_SECONDS = [0] * 20 + [0.5, -30, 600, 601, 3000, 90_000, 7 * 86_400, 8 * 86_400]

RULES = [
    ("temperature_high", "temperature", "above", 35.0),
    ("temperature_high", "temperature", "above", 40.0),
    ("low_voltage", "voltage", "below", 370.0),
    (None, "frequency", "above", 60.1),
    ("never", "voltage", "below", math.nan),
    ("never", "voltage", "below", math.inf),
    ("never", "voltage", "ABOVE", 0.0),
    ("never", "current", "above", 0.0),
    ("never", None, None, None),
]
CSV_HEADER = "Name,Visit Date,Town,Visit Reason,Violation Type,Finding,Points,Visit No"
CSV_NAMES = [
    "Inn",
    "inn",
    " Inn ",
    '"Fish, Chips"',
    '"The ""Spot"""',
    "",
    '""',
    "a\\b",
    "#1",
    "食堂",
]
CSV_ENDS = [
    ",RED,x,1,v",
    ",RED",
    ',"RED",x,1,v,extra',
    ",red,x",
    ",RED ,x",
    ",BLUE,x",
    ",,x",
    "",
]
NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b" ",
    b"[]",
    b"null",
    b"7",
    b"why? \xff",
    b'{"a":1} x',
    b"{'a':1}",
]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), table_path(folder, name)
        )
    return folder


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = generate_edge_case_readings(rng)
    rule_columns = ("alert_name", "measure_name", "direction", "threshold")
    csv_lines = [
        f"{name},d,t,r{suffix}" for name in CSV_NAMES for suffix in CSV_ENDS
    ] + ["", CSV_HEADER]
    json_lines = [
        json.dumps(_generate_payload(rng, row)) for row in rng.sample(readings, 80)
    ]
    return {
        "readings": readings,
        "telemetry_messages": _generate_messages(rng, readings),
        "history_dumps": _generate_dumps(rng, readings),
        "quoted_lines": _files(
            [json_lines + ["", " \t", "log text", '{"cut": "of', "[]"], ["{}"]]
        ),
        "inspection_lines": _files(
            [[CSV_HEADER, *rng.choices(csv_lines, k=90)] for _ in "abc"]
        ),
        "alert_rules": [
            dict(zip(rule_columns, rule), rule_id=i) for i, rule in enumerate(RULES)
        ],
        "commissioning_messages": _generate_messages(rng, readings),
    }


def generate_edge_case_readings(rng: random.Random) -> list[dict]:
    rows = [
        row
        for start in STARTS
        for device_id in DEVICES
        for row in _generate_reading_sequence(rng, device_id, start)
    ]
    rng.shuffle(rows)
    rows = [{"reading_id": reading_id, **row} for reading_id, row in enumerate(rows)]
    return rows + rng.choices(rows, k=len(rows) // 10)


def _generate_reading_sequence(
    rng: random.Random, device_id: str | None, event_time
) -> list[dict]:
    rows, values = [], {}
    change_probability = rng.choice([0.03, 0.3, 0.9])
    for _ in range(rng.randint(1, 70)):
        intervals = PAUSES_SECONDS if rng.random() < 0.06 else STEPS_SECONDS
        event_time += timedelta(seconds=rng.choice(intervals))
        for name, value in _generate_values(rng).items():
            if name not in values or rng.random() < change_probability:
                values[name] = value
        rows.append(
            {
                "device_id": device_id,
                "event_time": event_time if rng.random() > 0.02 else None,
                "received_at": event_time
                + timedelta(seconds=rng.choice(DELAYS_SECONDS)),
                **values,
            }
        )
    return rows


def _generate_values(rng: random.Random) -> dict:
    values = {
        name: round(rng.uniform(measure.low, measure.high), measure.decimals)
        for name, measure in MEASURES.items()
    }
    values["temperature"] = rng.choice(TEMPERATURES)
    if rng.random() < 0.3:
        values[rng.choice(list(MEASURES))] = rng.choice(BAD_NUMBERS)
    alerts = rng.choices(ALERTS, k=rng.randint(0, 3)) if rng.random() > 0.1 else None
    return {**values, "status": rng.choice(STATUSES), "alerts": alerts}


def _generate_payload(rng: random.Random, row: dict) -> dict:
    event_time = row["event_time"] and row["event_time"] + timedelta(
        seconds=rng.choice([0, 0, 0, 1])
    )
    fields = {
        "device_id": row["device_id"],
        "timestamp": event_time and event_time.isoformat(),
    }
    for name, measure in MEASURES.items():
        value = row[name]
        is_unquoted = value is None or (math.isfinite(value) and rng.random() > 0.1)
        fields[measure.field] = value if is_unquoted else str(value)
    fields |= {"status": row["status"], "alerts": row["alerts"]}
    edge_case_overrides = [
        {"alert": "low_voltage"},
        {"alert": 5, "alerts": '["x"]'},
        {"device_id": 7, "status": True},
        {"temperature": 44.4},
        {"temperature": True, "voltage": [1], "current": "12,5", "frequency": " 60"},
        {"timestamp": "2025-02-30T00:00:00Z"},
        {"timestamp": "2025-01-01T05:30:00+05:30", "rack": {"temperature": 99}},
    ]
    return fields | (rng.choice(edge_case_overrides) if rng.random() < 0.3 else {})


def _generate_messages(rng: random.Random, readings: list[dict]) -> list[dict]:
    values = [
        json.dumps(_generate_payload(rng, row)).encode()
        for row in rng.sample(readings, 500)
    ]
    values += (
        rng.choices(values, k=50)
        + [value[:-9] for value in values[:5]]
        + NON_OBJECT_PAYLOADS * 2
    )
    rng.shuffle(values)
    offsets, rows = [-70, 0, 2**40], []
    for value in values:
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1] * 12 + [2, 3, 64, 200])
        rows.append(
            {
                "partition_id": partition,
                "msg_offset": offsets[partition],
                "broker_time": utc(2025, 1, 4, 18) + timedelta(hours=rng.randrange(40)),
                "msg_key": rng.choice([None, None, b"", b"unit-1", b"\xfe"]),
                "msg_value": value,
            }
        )
    return rows


def _generate_dumps(rng: random.Random, readings: list[dict]) -> list[dict]:
    sampled_readings = rng.sample(readings, 60)
    texts = [
        json.dumps(
            [
                _generate_payload(rng, row)
                for row in rng.choices(sampled_readings, k=20)
            ],
            indent=2,
        )
        for _ in range(8)
    ]
    texts += [
        None,
        "",
        "[]",
        " [ ] ",
        "[{}]",
        "[{}, null]",
        "[{}, 3]",
        "{}",
        "[{}] x",
        texts[0][:-1],
    ]
    return [
        {
            "dump_id": dump_id,
            "exported_at": utc(2025, 1, rng.randint(5, 7)),
            "dump_text": text,
        }
        for dump_id, text in enumerate(texts)
    ]


def _files(files: list[list[str]]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
