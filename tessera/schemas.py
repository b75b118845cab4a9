"""Schemas of the two feeds and the event codes of the device log."""

from __future__ import annotations

from pyspark.sql import types as T

# The enrolment CSV: 13 positional columns, every one a nullable string.
ENROLMENT_COLUMNS = [
    "enrol_date",
    "registrar",
    "agency",
    "state",
    "district",
    "sub_district",
    "pin_code",
    "gender",
    "age",
    "n_generated",
    "n_rejected",
    "n_mobile",
    "n_email",
]
ENROLMENT_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ENROLMENT_COLUMNS])

# Numeric enrolment columns in the order they are validated, with their types.
ENROLMENT_MEASURES = {
    "age": "int",
    "n_generated": "bigint",
    "n_rejected": "bigint",
    "n_mobile": "bigint",
    "n_email": "bigint",
}
ENROLMENT_RAW_COLUMNS = ENROLMENT_COLUMNS + ["source_file"]

# Device log line: seven '^'-separated fields.
STB_FIELDS = [
    "server_id",
    "request_type",
    "event_code",
    "event_ts",
    "payload",
    "device_id",
    "secondary_ts",
]
STB_MIN_FIELDS = 7
STB_EVENT_COLUMNS = [
    "file_name",
    "line_no",
    "server_id",
    "request_type",
    "event_code",
    "event_ts",
    "payload",
    "device_id",
    "secondary_ts",
    "payload_ok",
]

# Event codes and the payload keys each one carries.
VIEWING = 100            # Duration, ChannelNumber, ChannelType
POWER = 101              # PowerState
OFFER_CODES = (102, 113)  # OfferId, Price
BUTTON = 107             # ButtonName
RECORDING_CODES = (115, 118)  # ProgramId, Duration, Frequency
RECORDING_RANGE = 118
DIAGNOSTIC = 0           # BadBlocks

# Gender codes counted by the share reports.
MALE = "M"
FEMALE = "F"
