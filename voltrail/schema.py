"""Telemetry fields, nominal ranges and table schemas."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Measure:
    """A sensor measure's payload field name, nominal range and serialized precision."""

    field: str
    low: float
    high: float
    decimals: int


# The six measures by column name, in volts, amperes, degrees Celsius, percent, watts and hertz.
MEASURES = {
    "voltage": Measure("voltage", 360.0, 400.0, 2),
    "current_amps": Measure("current", 10.0, 20.0, 2),
    "temperature": Measure("temperature", 20.0, 45.0, 1),
    "state_of_charge": Measure("state_of_charge", 10.0, 100.0, 1),
    "power_output": Measure("power_output", 4500.0, 6000.0, 2),
    "frequency": Measure("frequency", 59.9, 60.2, 1),
}

# Statuses and alerts defined by the device specification.
OPERATIONAL, MAINTENANCE, FAULT = STATUSES = ("operational", "maintenance", "fault")
ALERT_NAMES = ("temperature_high", "low_voltage", "over_current", "battery_depleted")

HIGH_TEMPERATURE_CELSIUS = 35.0
NOMINAL_HERTZ = 60.0

# Devices report at least once a minute. Gaps longer than this limit are treated as missing data.
MAX_GAP = timedelta(minutes=5)

# A larger difference between event time and arrival time indicates an incorrect device clock.
MAX_PLAUSIBLE_DELAY = timedelta(days=7)

# Payload fields, in the order devices send them.
PAYLOAD_FIELDS = (
    "device_id",
    "timestamp",
    *(measure.field for measure in MEASURES.values()),
    "status",
    "alerts",
)

# Decoded payload schema.
READING_COLUMNS = ("device_id", "event_time", *MEASURES, "status", "alerts")
READING_SCHEMA = (
    "device_id string, event_time timestamp, "
    + "".join(f"{name} double, " for name in MEASURES)
    + "status string, alerts array<string>"
)

# History table schema: a decoded payload plus its arrival sequence number and arrival time.
HISTORY_COLUMNS = ("reading_id", *READING_COLUMNS, "received_at")
HISTORY_SCHEMA = f"reading_id bigint, {READING_SCHEMA}, received_at timestamp"

# Topic messages are identified by partition and offset, plus the source when topics are merged.
SOURCE_COLUMN = "source_name"
MESSAGE_ID_COLUMNS = ("partition_id", "msg_offset")
MESSAGE_ID_SCHEMA = "partition_id bigint, msg_offset bigint"
MESSAGE_SCHEMA = (
    f"{MESSAGE_ID_SCHEMA}, broker_time timestamp, msg_key binary, msg_value binary"
)
