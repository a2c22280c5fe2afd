"""Sets of minutes stored as hourly bitmasks: rows of ``hour`` and ``mask``, one bit per minute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from veilspan.functions.masks import (
    MASK_BITS,
    bit_runs,
    highest_bit,
    lowest_bit,
    range_mask,
)
from veilspan.operators.frames import aggregate
from veilspan.operators.store_side import explode_tokens
from veilspan.operators.token_map import TokenMap

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

# SQL expressions for a row's day and for the first and last minute set in its mask.
DAY = f"hour div {HOURS_PER_DAY}"
EARLIEST_MINUTE = f"({MASK_BITS} * hour + {lowest_bit('mask')})"
LATEST_MINUTE = f"({MASK_BITS} * hour + {highest_bit('mask')})"


def explode_by_hour(intervals_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per hour overlapping ``first_minute`` to ``last_minute``, keeping ``columns``."""
    hours_expr = (
        f"explode(sequence(first_minute div {MASK_BITS}, last_minute div {MASK_BITS}))"
    )
    mask_expr = range_mask("first_minute", "last_minute", "hour")
    exploded_df = intervals_df.selectExpr("*", f"{hours_expr} AS hour")
    return exploded_df.selectExpr(*columns, "hour", f"{mask_expr} AS mask")


def expand_tokens_to_minutes(tokens_df: DataFrame, token_map: TokenMap) -> DataFrame:
    """Replace each ``token`` with the minutes it covers, dropping rows with unknown tokens."""
    nodes_df = token_map.lookup("token", "first_minute", "last_minute").join(
        tokens_df, ["token"]
    )
    return explode_by_hour(
        nodes_df, *(name for name in tokens_df.columns if name != "token")
    )


def get_indexed_minutes(
    store_df: DataFrame, token_map: TokenMap, *columns: str
) -> DataFrame:
    """Return the unmerged minutes covered by each stored row's token list, keeping ``columns``."""
    return expand_tokens_to_minutes(explode_tokens(store_df, *columns), token_map)


def merge_minutes(minutes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge minute masks with a bitwise OR into one row per key and hour."""
    return aggregate(minutes_df, [*keys, "hour"], mask="bit_or(mask)")


def explode_minute_runs(minutes_df: DataFrame) -> DataFrame:
    """Return one row per contiguous run in each mask, as ``[run_start, run_end)``."""
    return minutes_df.selectExpr("*", f"inline({bit_runs('mask')})").selectExpr(
        *minutes_df.columns,
        f"{MASK_BITS} * hour + low AS run_start",
        f"{MASK_BITS} * hour + high + 1 AS run_end",
    )


def find_minute_gaps(merged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the gaps between each key's runs of minutes, as ``[gap_start, gap_end)``.

    Each key has at most one input row per hour of the domain, which bounds the window partition size.
    """
    previous_end = (
        f"lag(run_end) OVER (PARTITION BY {', '.join(keys)} ORDER BY run_start)"
    )
    runs_df = explode_minute_runs(merged_df)
    gaps_df = runs_df.selectExpr(
        *keys, f"{previous_end} AS gap_start", "run_start AS gap_end"
    )
    return gaps_df.filter("gap_start < gap_end")
