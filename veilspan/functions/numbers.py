"""Full-precision floating-point SQL literals."""

from collections.abc import Iterable


def double(number: float) -> str:
    """Return a ``double`` literal. Without the suffix, Spark would parse it as a decimal."""
    return f"{float(number):.17e}D"


def double_array_literal(numbers: Iterable[float]) -> str:
    """Return an array of ``double`` literals."""
    return f"array({', '.join(map(double, numbers))})"
