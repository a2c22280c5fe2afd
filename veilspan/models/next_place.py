"""Predict a roaming device's next access point."""

from pyspark.sql import DataFrame

from veilspan.operators.frames import aggregate
from veilspan.operators.movement import find_moves
from veilspan.operators.skew import KeySkew, Lookup
from veilspan.sources import scratch

# The population prior for an access point has the weight of this many of a device's own moves.
POPULATION_PRIOR_WEIGHT = 30


@scratch.result_only
def predict_next_places(
    placed: DataFrame,
    learn_before_s: int,
    crowd_weight: float = POPULATION_PRIOR_WEIGHT,
) -> DataFrame:
    """Train on moves that arrive before Unix time ``learn_before_s`` and predict the rest.

    A destination's score is the device's own transition count plus ``crowd_weight`` times the
    population's transition probability. The prediction is therefore the most common destination
    until the device's own history outweighs the prior.
    """
    moves = scratch.save(find_moves(placed))
    train_df = moves.filter(f"arrival_s < {learn_before_s}L")
    test_df = moves.filter(f"arrival_s >= {learn_before_s}L")

    global_counts = Lookup.save(
        aggregate(train_df, ["from_ap", "to_ap"], n_all="count(*)")
    )
    top_destinations = Lookup(
        aggregate(
            global_counts.table,
            ["from_ap"],
            n_leaving="sum(n_all)",
            n_usual="max(n_all)",
            usual_ap="min(struct(-n_all, to_ap)).to_ap",
        ),
        2 * global_counts.n_bytes,
    )
    device_counts = aggregate(
        train_df, ["mac_address", "from_ap", "to_ap"], n_own="count(*)"
    )
    device_counts = global_counts.join(
        device_counts,
        ["from_ap", "to_ap"],
        crowding=KeySkew(train_df, ["from_ap", "to_ap"]),
    )
    device_counts = top_destinations.join(
        device_counts, ["from_ap"], crowding=KeySkew(train_df, ["from_ap"])
    )
    # Score margin over the most common destination, assuming the device never went there.
    margin_expr = f"n_own + {crowd_weight} * (n_all - n_usual) / n_leaving AS lead"
    device_preferences = aggregate(
        device_counts.selectExpr("*", margin_expr).filter("lead > 0"),
        ["mac_address", "from_ap", "usual_ap"],
        own_ap="min(struct(-lead, to_ap)).to_ap",
    )
    overrides = Lookup.save(
        device_preferences.filter("own_ap != usual_ap").drop("usual_ap")
    )

    predictions = overrides.join(test_df, ["mac_address", "from_ap"], "left")
    predictions = top_destinations.join(
        predictions, ["from_ap"], "left", KeySkew(test_df, ["from_ap"])
    )
    return predictions.selectExpr(
        "mac_address",
        "from_ap",
        "timestamp_seconds(start_s) AS start_time",
        "timestamp_seconds(end_s) AS end_time",
        "to_ap AS actual_ap",
        "coalesce(own_ap, usual_ap) AS predicted_ap",
    )
