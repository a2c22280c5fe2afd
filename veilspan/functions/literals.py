"""Formatting of Python values as SQL literals."""


def literal(value: str | bytes | int) -> str:
    """Return a string, binary or bigint literal. Strings that need escaping are hex-encoded."""
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, bytes):
        return f"X'{value.hex()}'"
    if value.isprintable() and not {"'", "\\", "$"} & set(value):
        return f"'{value}'"
    return f"string({literal(value.encode())})"
