"""Measure how much of the tokens' secret time order the untrusted store could recover.

The attack reads only the store and uses four signals:

* ``record_ids``: ids increase with session end time, so they approximate a token's position;
* ``written_depths``: depths reveal session length, and short sessions locate a token more precisely;
* ``co_occurrence``: the other tokens in a row refine the position estimated from its id;
* ``list_order``: a token list that was stored unsorted is still in chronological order.

The token map is used only as ground truth to score the predictions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from veilspan.functions.token_lists import split_entries, extract_token
from veilspan.operators.frames import (
    aggregate,
    with_columns_evaluated_once,
    with_row_id,
)
from veilspan.operators.skew import Lookup
from veilspan.operators.token_map import TokenMap

POSITION_SIGNALS = ("record_ids", "written_depths", "co_occurrence")


def _parse_token_lists(stored_df: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        stored_df.filter("c3 != ''"), entries=split_entries("c3")
    )


def infer_token_positions(stored_df: DataFrame) -> DataFrame:
    """Estimate each token's position on the record id axis, with one column per signal."""
    depth_sql = "coalesce(try_cast(right(entry, 1) AS INT), 0)"
    minutes_sql = (
        f"aggregate(entries, 0D, (total, entry) -> total + pow(2, {depth_sql}))"
    )
    parsed_df = _parse_token_lists(with_row_id(stored_df.selectExpr("record_id", "c3")))
    occurrences_df = (
        with_columns_evaluated_once(parsed_df, weight=f"pow({minutes_sql}, -2)")
        .selectExpr("row_id", "record_id", "weight", "explode(entries) AS entry")
        .selectExpr("* EXCEPT (entry)", f"{extract_token('entry')} AS token")
        .filter("token != ''")
    )
    position_lookup = Lookup.save(
        aggregate(
            occurrences_df,
            ["token"],
            record_ids="avg(record_id)",
            written_depths="sum(weight * record_id) / sum(weight)",
            certainty="sum(weight)",
        )
    )
    row_window = "OVER (PARTITION BY row_id)"
    row_position_sql = f"sum(certainty * written_depths) {row_window} / sum(certainty) {row_window} AS row_place"
    return aggregate(
        position_lookup.join(occurrences_df, ["token"]).selectExpr(
            "*", row_position_sql
        ),
        ["token"],
        record_ids="max(record_ids)",
        written_depths="max(written_depths)",
        co_occurrence="sum(weight * row_place) / sum(weight)",
    )


def infer_token_successors(stored_df: DataFrame) -> DataFrame:
    """Compute net ``votes`` from unsorted lists for ``token`` directly preceding ``later_token``."""
    unsorted_df = _parse_token_lists(stored_df).filter("entries != sort_array(entries)")
    adjacent_pairs_df = unsorted_df.selectExpr(
        "inline(arrays_zip(entries, slice(entries, 2, size(entries)))) AS (entry, next_entry)"
    ).selectExpr(
        f"{extract_token('entry')} AS a", f"{extract_token('next_entry')} AS b"
    )
    votes_df = adjacent_pairs_df.filter("a != '' AND b != ''").selectExpr(
        "stack(2, a, b, 1, b, a, -1) AS (token, later_token, vote)"
    )
    return aggregate(votes_df, ["token", "later_token"], votes="sum(vote)")


def score_order_recovery(
    stored_df: DataFrame,
    token_map: TokenMap,
    distances: Sequence[int] = (0, 16, 64, 1440),
) -> DataFrame:
    """Count the correctly ordered token pairs for each signal and distance.

    A pair is two stored tokens with exactly ``minutes_between`` minutes between their nodes, so
    a token pairs with at most one later token per depth. A signal may produce ties; ``recovered``
    scores those as half correct, so 0.5 is the random baseline and 1 is full recovery.
    """
    ground_truth = token_map.lookup("token", "first_minute", "last_minute")
    position_lookup = Lookup.save(
        ground_truth.join(infer_token_positions(stored_df), ["token"])
    )
    earlier_df = position_lookup.table.selectExpr(
        "*", f"explode(array({', '.join(map(str, distances))})) AS minutes_between"
    ).selectExpr(
        "* EXCEPT (first_minute)", "last_minute + 1 + minutes_between AS first_minute"
    )
    later_lookup = position_lookup.view(
        "first_minute",
        *(f"{name} AS later_{name}" for name in ("token", *POSITION_SIGNALS)),
    )
    pairs_df = later_lookup.join(earlier_df, ["first_minute"]).join(
        infer_token_successors(stored_df), ["token", "later_token"], "left"
    )
    # Round to a thousandth of an id so that floating-point noise counts as a tie.
    score_exprs = {
        name: f"sign(bround(later_{name} - {name}, 3))" for name in POSITION_SIGNALS
    }
    score_exprs["list_order"] = "sign(coalesce(votes, 0))"
    score_exprs["combined"] = (
        f"IF(votes != 0, sign(votes), {score_exprs['written_depths']})"
    )
    stack_args = ", ".join(f"'{name}', {sql}" for name, sql in score_exprs.items())
    scored_df = pairs_df.selectExpr(
        "minutes_between", f"stack({len(score_exprs)}, {stack_args}) AS (clue, verdict)"
    )
    return aggregate(
        scored_df,
        ["clue", "minutes_between"],
        n_pairs="count(*)",
        n_decided="count_if(verdict != 0)",
        n_correct="count_if(verdict > 0)",
        recovered="avg(verdict + 1) / 2",
    )
