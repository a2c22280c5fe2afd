"""Known-answer and tamper-detection tests for the ciphers. All keys here are test-only."""

import hmac
import json

import pytest

from tests import small_site
from tests.brute_force import aes
from tests.brute_force.terms import KEY, NEW_KEY
from tests.compare import collect_rows
from veilspan import Keyring, SealKeys
from veilspan.functions import cipher
from veilspan.keys import SAMPLE_KEYS, generate_key_file_text
from veilspan.operators.encryption import decrypt_columns, encrypt_columns
from veilspan.operators.frames import with_columns
from veilspan.operators.sealed import seal, build_sealed_indexer, unseal
from veilspan.sources import scratch

# Test vector from FIPS 197, appendix C.1.
BLOCK = "00112233445566778899aabbccddeeff"
ENCRYPTED_BLOCK = "69c4e0d86a7b0430d8cdb78070b4c55a"


def test_both_aes_implementations_match_fips_test_vector(spark):
    encrypted = spark.sql("SELECT " + cipher.ecb_encrypt(f"X'{BLOCK}'", KEY)).first()[0]
    assert encrypted[:16].hex() == ENCRYPTED_BLOCK
    assert aes.encrypt_block(bytes.fromhex(BLOCK), KEY).hex() == ENCRYPTED_BLOCK


def test_ciphertexts_are_deterministic_and_decrypt_only_with_correct_key(frame):
    plaintext_df = frame(
        [("AP-07", None), ("", "x" * 16), ("é" * 100, "AP-07")], "a string, b string"
    )
    encrypted_df = encrypt_columns(plaintext_df, KEY, c1="a", c2="b")
    decrypted_df = decrypt_columns(encrypted_df, KEY, a_again="c1", b_again="c2")
    first, second, third = rows = collect_rows(
        decrypt_columns(decrypted_df, NEW_KEY, foreign="c1")
    )
    assert first.c1 == third.c2 == "hDYZkynMpE6EME/KFezL7Q=="
    assert (first.c2, len(second.c1), len(second.c2)) == (None, 24, 44)
    assert "\n" not in third.c1
    assert all(
        (row.a_again, row.b_again, row.foreign) == (row.a, row.b, None) for row in rows
    )


@pytest.mark.parametrize("key_bytes", [16, 64, 65])
def test_hmac_matches_standard_library(spark, key_bytes):
    key = bytes(range(key_bytes))
    digest = spark.sql("SELECT " + cipher.hmac_hex("'Küche'", key)).first()[0]
    assert digest == hmac.new(key, "Küche".encode(), "sha256").hexdigest()


@pytest.fixture(scope="module")
def sealed(spark, frame):
    duplicate_sessions = [(1, "same", "same", small_site.DOMAIN.epoch_s, 60)] * 2
    indexer = build_sealed_indexer(spark, SAMPLE_KEYS.seal, small_site.DOMAIN)
    return scratch.save(
        seal(
            small_site.make_valid_sessions(frame, duplicate_sessions),
            SAMPLE_KEYS.seal,
            indexer,
        )
    )


def test_sealed_ciphertexts_are_randomized_and_tags_are_deterministic(sealed):
    first, second = collect_rows(sealed)
    assert first.ap_enc != second.ap_enc and first.stay_enc != second.stay_enc
    assert first.mac_tag == second.mac_tag != first.ap_tag == second.ap_tag


@pytest.mark.parametrize(
    ("tampering", "still_readable"),
    [
        ({}, ("same", "same")),
        ({"ap_enc": "overlay(ap_enc PLACING X'00ff00ff' FROM 13)"}, ("same", None)),
        ({"stay_enc": "substr(stay_enc, 1, 5)"}, (None, "same")),
        ({"ap_enc": "stay_enc", "stay_enc": "ap_enc"}, (None, None)),
        ({"record_id": "record_id + 1"}, (None, None)),
    ],
)
def test_tampered_or_swapped_sealed_values_do_not_decrypt(
    sealed, tampering, still_readable
):
    decrypted_df = unseal(with_columns(sealed, **tampering), SAMPLE_KEYS.seal)
    assert {
        (row.mac_address, row.access_point) for row in collect_rows(decrypted_df)
    } == {still_readable}


def test_keys_are_validated_and_omitted_from_repr():
    keys = Keyring.from_json(generate_key_file_text())
    assert keys.store != keys.next_store
    assert repr(keys.store) not in repr(keys)
    with pytest.raises(ValueError, match="lacks: next_store"):
        Keyring.from_json(json.dumps({"store": ""}))
    with pytest.raises(ValueError, match="a key of their own"):
        SealKeys(KEY, KEY, NEW_KEY)
    with pytest.raises(ValueError, match="16, 24 or 32"):
        SealKeys(b"short", KEY, NEW_KEY)
