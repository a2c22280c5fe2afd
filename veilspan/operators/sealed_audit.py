"""Detection and repair of tampering by the host of a text-encoded sealed store.

In this layout, device, access point and stay are each a base64 AES-GCM ciphertext, with
``<record_id>:<column>`` as associated data. Tags and tokens are hex HMACs. They are not
authenticated themselves, so they are verified against the values that decrypt successfully.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from veilspan.domain import TimeDomain
from veilspan.functions.cipher import gcm_decrypt, hmac_hex, to_base64
from veilspan.functions.rules import first_violated_rule
from veilspan.functions.times import UTC_TEXT_LENGTH, to_minute_offset, parse_utc_text
from veilspan.keys import TextSealKeys
from veilspan.operators.frames import with_columns, with_columns_evaluated_once
from veilspan.operators.time_index import Indexer
from veilspan.operators.token_map import TokenMap

_VALUES = ("mac", "ap", "stay")
_SEALED_FIELDS = ("mac_enc", "ap_enc", "stay_enc")
_INDEX_FIELDS = ("mac_tag", "ap_tag", "tokens")


def find_tampered_fields(
    sealed: DataFrame, keys: TextSealKeys, domain: TimeDomain
) -> DataFrame:
    """Return ``record_id``, ``field`` and ``finding`` for each invalid column of each row.

    A value is ``missing`` or ``not_authentic``. ``wrong_tag`` and ``wrong_tokens`` can only be
    detected if the value decrypts; token order and duplicates are ignored. Each row is checked
    independently in the task that reads it, and no decrypted data is written.
    """
    return _unpivot_findings(
        _audit_all_fields(sealed, keys, domain), [*_SEALED_FIELDS, *_INDEX_FIELDS]
    )


def find_unrecoverable_values(
    sealed: DataFrame, keys: TextSealKeys, domain: TimeDomain
) -> DataFrame:
    """Return the findings that can't be repaired because a value fails to decrypt."""
    return _unpivot_findings(
        _audit_values_and_tags(sealed, keys, domain), _SEALED_FIELDS
    )


def with_rebuilt_index(
    sealed: DataFrame, keys: TextSealKeys, domain: TimeDomain
) -> DataFrame:
    """Return all rows, with incorrect tags and tokens recomputed from the values that decrypt.

    ``repaired`` is a comma-separated list of the changed columns. Everything else is left as is, so
    the repair is idempotent.
    """
    repair_exprs = {
        name: f"IF({name}_finding IS NULL, {name}, due_{name}) AS {name}"
        for name in _INDEX_FIELDS
    }
    repaired_names = ", ".join(
        f"nvl2({name}_finding, '{name}', NULL)" for name in _INDEX_FIELDS
    )
    return _audit_all_fields(sealed, keys, domain).selectExpr(
        *(repair_exprs.get(name, name) for name in sealed.columns),
        f"concat_ws(',', {repaired_names}) AS repaired",
    )


def _unpivot_findings(audited: DataFrame, fields: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(f"'{field}', {field}_finding" for field in fields)
    findings = audited.selectExpr(
        "record_id", f"stack({len(fields)}, {stack_args}) AS (field, finding)"
    )
    return findings.filter("finding IS NOT NULL")


def _audit_all_fields(
    sealed: DataFrame, keys: TextSealKeys, domain: TimeDomain
) -> DataFrame:
    """Add a finding column for every field, along with the expected tags and tokens."""
    indexer = Indexer.of_tokens(
        TokenMap.keyed(sealed.sparkSession, keys.tokens, domain)
    )
    stored_tokens = "sort_array(array_distinct(nvl(tokens, array())))"
    return with_columns(
        indexer.with_labels(_audit_values_and_tags(sealed, keys, domain)),
        due_tokens="sort_array(labels)",
        tokens_finding=first_violated_rule(
            {"wrong_tokens": f"{stored_tokens} != sort_array(labels)"}
        ),
    )


def _audit_values_and_tags(
    sealed: DataFrame, keys: TextSealKeys, domain: TimeDomain
) -> DataFrame:
    """Add the findings for values and tags, the expected tags, and the stay's minute range."""
    decoded = with_columns_evaluated_once(
        sealed,
        **{f"{name}_bytes": f"try_to_binary({name}_enc, 'base64')" for name in _VALUES},
    )
    decrypted = with_columns_evaluated_once(
        decoded, **{name: _open(name, keys.values) for name in _VALUES}
    )

    rules_by_field = {
        f"{name}_enc": {
            "missing": f"{name}_enc IS NULL",
            "not_authentic": f"{name} IS NULL",
        }
        for name in _VALUES
    }
    tag_keys = {"mac": keys.device_tags, "ap": keys.place_tags}
    tagged = with_columns_evaluated_once(
        decrypted,
        **{f"due_{name}_tag": hmac_hex(name, key) for name, key in tag_keys.items()},
    )
    for name in tag_keys:
        rules_by_field[f"{name}_tag"] = {
            "wrong_tag": f"due_{name}_tag != nvl({name}_tag, '')"
        }
    start, end = (
        parse_utc_text(f"{side}(stay, {UTC_TEXT_LENGTH})") for side in ("left", "right")
    )
    return with_columns_evaluated_once(
        tagged,
        first_minute=to_minute_offset(start, domain),
        last_minute=to_minute_offset(end, domain),
        **{
            f"{field}_finding": first_violated_rule(rules)
            for field, rules in rules_by_field.items()
        },
    ).drop(*_VALUES)


def _open(name: str, key: bytes) -> str:
    """Return SQL to decrypt a value. Base64 has unused bits, so also require canonical encoding."""
    plaintext = gcm_decrypt(
        f"{name}_bytes", key, f"concat(string(record_id), ':{name}_enc')"
    )
    return f"IF({to_base64(f'{name}_bytes')} = {name}_enc, {plaintext}, NULL)"
