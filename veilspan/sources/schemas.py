"""Schemas for all inputs, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# The fields of an exported log line, in order.
LOG_FIELDS = (
    "ip_address",
    "mac_address",
    "association_time",
    "vendor",
    "access_point",
    "device_name",
    "map_location",
    "ssid",
    "profile",
    "vlan_id",
    "protocol",
    "session_duration",
    "policy_type",
    "throughput",
)

# A message contains the log fields, with the duration in seconds, followed by the record ID.
MESSAGE_FIELDS = (
    *("duration_s" if name == "session_duration" else name for name in LOG_FIELDS),
    "record_id",
)

SESSION_SCHEMA = dict.fromkeys(MESSAGE_FIELDS, "string") | {
    "association_time": "timestamp",
    "duration_s": "bigint",
    "record_id": "bigint",
}
LOG_LINE_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "sent_at": "timestamp",
    "msg_key": "string",
    "msg_value": "string",
}

# c1 is the device, c2 the access point, c3 the token list and c4 the session interval.
STORE_SCHEMA = {
    "record_id": "bigint",
    "c1": "string",
    "c2": "string",
    "c3": "string",
    "c4": "string",
}
PERIOD_STORE_SCHEMA = STORE_SCHEMA | {"period_no": "int"}
SEALED_STORE_SCHEMA = {
    "record_id": "bigint",
    "day_tag": "bigint",
    "mac_tag": "binary",
    "ap_tag": "binary",
    "tokens": "array<binary>",
    "ap_enc": "binary",
    "stay_enc": "binary",
}
# Text-encoded variant of the sealed layout: values in base64, tags and tokens in hex.
TEXT_SEALED_STORE_SCHEMA = {
    "record_id": "bigint",
    "mac_enc": "string",
    "ap_enc": "string",
    "stay_enc": "string",
    "mac_tag": "string",
    "ap_tag": "string",
    "tokens": "array<string>",
}
TOKEN_MAP_SCHEMA = {"node_no": "bigint", "token": "string"}
ACCESS_POINT_SCHEMA = {
    "access_point": "string",
    "device_name": "string",
    "building": "string",
    "floor_no": "int",
}
RANGE_QUERY_SCHEMA = {
    "query_id": "bigint",
    "range_start": "timestamp",
    "range_end": "timestamp",
    "access_point": "string",
}
PRESENCE_QUERY_SCHEMA = RANGE_QUERY_SCHEMA | {"mac_address": "string"}
OPT_OUT_SCHEMA = {
    "request_id": "bigint",
    "mac_address": "string",
    "requested_at": "timestamp",
}


def ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
