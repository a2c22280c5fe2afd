"""Test the physical plan properties that jobs rely on for scalability and confidentiality."""

import re

import pytest

from veilspan.operators import movement, sealed, store_side
from veilspan.operators.encryption import decrypt_sessions, stored_form
from veilspan.operators.questions import encrypt_range_queries
from veilspan.operators.skew import Lookup
from veilspan.plans.workspace import SAMPLE_SETTINGS, Workspace
from veilspan.session import RECOMMENDED_SETTINGS


@pytest.fixture(scope="module")
def work(spark, sample_dir):
    return Workspace(spark, sample_dir, SAMPLE_SETTINGS)


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_encryption_avoids_session_shuffle_and_calls_cipher_once(work, explain):
    plan = explain(stored_form(work.valid_sessions(), work.scheme))
    assert set(re.findall(r"\bExchange \w+\((\w+)", plan)) == {
        "chunk",
        "stretch_length",
    }
    assert plan.count("aesEncrypt") == 1


def test_sealing_avoids_session_shuffle(work, explain):
    indexer = sealed.build_sealed_indexer(work.spark, work.keys.seal, work.domain)
    plan = explain(sealed.seal(work.valid_sessions(), work.keys.seal, indexer))
    assert set(re.findall(r"\bExchange \w+\((\w+)", plan)) == {
        "chunk",
        "stretch_length",
    }


def test_scan_prunes_columns_and_pushes_down_validation_filters(work, explain):
    plan = explain(stored_form(work.valid_sessions(), work.scheme), "formatted")
    assert "vendor" not in plan
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(association_time", plan)


def test_filter_does_not_repeat_decryption(work, explain):
    sessions_df = decrypt_sessions(
        work.table("encrypted_sessions"), work.keys.store, work.domain
    )
    plan = explain(sessions_df.filter("readable AND mac_address != access_point"))
    assert (plan.count("aesDecrypt"), count_shuffles(plan)) == (1, 0)


def test_store_matches_queries_without_key_or_token_map(work, explain):
    encrypted_queries = encrypt_range_queries(
        work.table("range_queries").limit(3), work.scheme
    )
    query_lookup = Lookup.save(encrypted_queries.table)
    assert sorted(query_lookup.table.columns) == ["ap_enc", "query_id", "token"]
    matches_df = store_side.match_ranges(work.table("encrypted_sessions"), query_lookup)
    plan = explain(matches_df, "formatted").lower()
    assert work.keys.store.hex() not in plan and "token_map" not in plan


def test_recommended_settings_redact_keys_in_plans(spark, work, explain):
    setting = "spark.sql.redaction.string.regex"
    sessions_df = decrypt_sessions(
        work.table("encrypted_sessions"), work.keys.store, work.domain
    )
    assert work.keys.store.hex() in explain(sessions_df, "extended").lower()
    spark.conf.set(setting, RECOMMENDED_SETTINGS[setting])
    try:
        assert work.keys.store.hex() not in explain(sessions_df, "extended").lower()
    finally:
        spark.conf.unset(setting)


def test_resolve_overlaps_shuffles_once_for_unskewed_devices(spark, explain):
    sessions_df = spark.range(5000).selectExpr(
        "string(id) AS mac_address",
        "'ap' AS access_point",
        "id AS start_s",
        "id AS end_s",
    )
    assert count_shuffles(explain(movement.resolve_overlaps(sessions_df))) == 1


def test_lookup_join_respects_broadcast_threshold(work, explain, no_broadcasts):
    access_point_lookup = Lookup.measure(
        work.table("access_points").drop("device_name")
    )
    assert "Broadcast" not in explain(
        access_point_lookup.join(work.valid_sessions(), ["access_point"])
    )
