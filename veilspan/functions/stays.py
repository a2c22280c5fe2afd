"""Compact binary encoding of a stay: a device and its exact start and end times.

The first byte is a format tag. In the packed formats it is followed by a 4-byte start, a 3-byte
duration and the device, which takes half the space if it is lowercase hex, as digests are. Times
that don't fit fall back to the text ``start end device``, which older stores use for every row.
"""

_PLAIN_DEVICE, _HEX_DEVICE = "X'00'", "X'01'"


def pack_stay(device: str, start: str, end: str) -> str:
    """Encode a stay in its shortest format. Packed times are fixed-width to avoid length leakage."""
    duration = f"({end} - {start})"
    in_range = (
        f"{start} BETWEEN 0 AND {2**32 - 1} AND {duration} BETWEEN 0 AND {2**24 - 1}"
    )
    packed_times = (
        f"unhex(lpad(hex(shiftleft(bigint({start}), 24) + {duration}), 14, '0'))"
    )
    is_hex = f"octet_length({device}) % 2 = 0 AND {device} NOT RLIKE '[^0-9a-f]'"
    packed_hex = f"concat({_HEX_DEVICE}, {packed_times}, unhex({device}))"
    packed_plain = f"concat({_PLAIN_DEVICE}, {packed_times}, binary({device}))"
    text_fallback = f"binary(concat_ws(' ', string({start}), string({end}), {device}))"
    return (
        f"IF({in_range}, IF({is_hex}, {packed_hex}, {packed_plain}), {text_fallback})"
    )


def unpack_stay(stay: str) -> tuple[str, str, str]:
    """Decode a stay in any supported format into device, start and end expressions."""
    format_tag = f"substr({stay}, 1, 1)"
    device_bytes = f"substr({stay}, 9)"
    is_packed = f"{format_tag} <= {_HEX_DEVICE}"
    text_fields = f"split(string({stay}), ' ', 3)"
    device = f"IF({format_tag} = {_HEX_DEVICE}, lower(hex({device_bytes})), string({device_bytes}))"
    start = _bytes_to_bigint(f"substr({stay}, 2, 4)")
    duration = _bytes_to_bigint(f"substr({stay}, 6, 3)")
    return (
        f"IF({is_packed}, {device}, {text_fields}[2])",
        f"IF({is_packed}, {start}, bigint({text_fields}[0]))",
        f"IF({is_packed}, {start} + {duration}, bigint({text_fields}[1]))",
    )


def _bytes_to_bigint(data: str) -> str:
    return f"bigint(conv(hex({data}), 16, 10))"
