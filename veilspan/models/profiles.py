"""Infer a device's user profile using only its session times and locations."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

from veilspan.domain import MINUTES_PER_DAY, TimeDomain
from veilspan.functions.masks import MASK_BITS
from veilspan.functions.times import day_date
from veilspan.models.training import SEED, training_set, with_feature_vector
from veilspan.operators.frames import aggregate
from veilspan.operators.numbering import add_row_numbers
from veilspan.operators.skew import Lookup
from veilspan.sources import scratch

# Extra tree depth beyond that needed for one leaf per profile, and MLlib's depth limit.
_EXTRA_TREE_DEPTH = 3
_MAX_TREE_DEPTH = 30

# Hold out a quarter of the devices by MAC address hash, so the split is deterministic.
HOLDOUT_CONDITION = "left(sha2(mac_address, 256), 1) < '4'"


def build_device_features(placed: DataFrame, domain: TimeDomain) -> DataFrame:
    """Build per-device ``habits`` features: visit frequency, timing, duration and location count."""
    daily_stats = aggregate(
        placed,
        ["mac_address", f"first_minute div {MINUTES_PER_DAY} AS day"],
        sessions="count(*)",
        seconds="sum(duration_s)",
        longest="max(duration_s)",
        arrival=f"min(first_minute % {MINUTES_PER_DAY})",
        departure=f"max(first_minute % {MINUTES_PER_DAY} + last_minute - first_minute)",
        # Hash access points into a fixed-size bitmask to approximate their distinct count.
        places=f"bit_or(shiftleft(1L, pmod(hash(access_point), {MASK_BITS})))",
    )
    feature_exprs = (
        "count(*)",
        "avg(sessions)",
        "avg(seconds)",
        "sum(seconds) / sum(sessions)",
        "avg(longest)",
        "avg(arrival)",
        "avg(arrival * arrival) - pow(avg(arrival), 2)",
        "avg(departure)",
        "avg(bit_count(places))",
        "bit_count(bit_or(places))",
        f"count_if(weekday({day_date('day', domain)}) >= 5) / count(*)",
    )
    return aggregate(
        daily_stats, ["mac_address"], habits=f"array({', '.join(feature_exprs)})"
    )


def build_device_labels(placed: DataFrame) -> DataFrame:
    """Return each device's most frequent profile as its ``label``, with a ``held_out`` flag."""
    counts = aggregate(
        placed.filter("profile IS NOT NULL"), ["mac_address", "profile"], n="count(*)"
    )
    labels = aggregate(
        counts, ["mac_address"], label="min(struct(-n, profile)).profile"
    )
    return labels.selectExpr("*", f"{HOLDOUT_CONDITION} AS held_out")


@scratch.result_only
def infer_profiles(placed: DataFrame, domain: TimeDomain) -> DataFrame:
    """Return every labelled device with the profile ``predicted`` by a random forest.

    The model is trained on all labelled devices outside the holdout set. Tree depth grows with the
    number of distinct profiles in the training data.
    """
    labelled_features = build_device_labels(placed).join(
        build_device_features(placed, domain), "mac_address"
    )
    devices, metrics = scratch.save_with_metrics(
        labelled_features, n_taught="count_if(NOT held_out)"
    )
    train_devices = devices.filter("NOT held_out")
    indexed_labels, n_classes = add_row_numbers(
        train_devices.select("label").distinct(), ["label"], "class_no", 0
    )
    classes = Lookup.measure(indexed_labels)

    if n_classes > 1:
        # Declare at least three classes: a binary forest keeps a non-serializable training summary.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 3)}}
        examples = with_feature_vector(classes.join(train_devices, ["label"]), "habits")
        depth = min(n_classes.bit_length() + _EXTRA_TREE_DEPTH, _MAX_TREE_DEPTH)
        forest = RandomForestClassifier(
            labelCol="class_no", numTrees=20, maxDepth=depth, seed=SEED
        )
        with training_set(examples, "mac_address", metrics["n_taught"]) as train_df:
            model = forest.fit(train_df.withMetadata("class_no", label_metadata))
        predictions = model.transform(with_feature_vector(devices, "habits"))
    else:
        predictions = devices.selectExpr("*", "0 AS prediction")
    device_columns = ("mac_address", "label", "held_out")
    predicted_classes = predictions.selectExpr(
        *device_columns, "bigint(prediction) AS class_no"
    )
    decoded = classes.view("class_no", "label AS predicted").join(
        predicted_classes, ["class_no"], "left"
    )
    return decoded.select(*device_columns, "predicted")
