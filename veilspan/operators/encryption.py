"""Encrypt plaintext sessions into rows of the five-column store, and decrypt them again.

In Spark, initialising a cipher costs far more than running it. ECB processes blocks independently,
so all values in a row are concatenated for a single cipher call and split afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from veilspan.domain import TimeDomain
from veilspan.functions import cipher
from veilspan.functions.times import (
    UTC_TEXT_LENGTH,
    to_minute_offset,
    parse_utc_text,
    format_utc_text,
)
from veilspan.operators.frames import with_columns_evaluated_once
from veilspan.operators.time_index import Indexer
from veilspan.operators.token_map import TokenMap
from veilspan.sources.schemas import STORE_SCHEMA

# SQL that formats a validated session's exact start and end times as text.
STAY_TEXT = f"concat({format_utc_text('start_s')}, ' ', {format_utc_text('end_s')})"


class EncryptionScheme:
    """Holds a store's two secrets: its AES key and its token map."""

    def __init__(self, key: bytes, token_map: TokenMap) -> None:
        self.key = key
        self.token_map = token_map
        self.domain = token_map.domain

    @cached_property
    def indexer(self) -> Indexer:
        """The indexer that builds this store's token lists."""
        return Indexer.of_entries(self.token_map)

    def prepared(self) -> EncryptionScheme:
        """Return a copy with its index tables materialised, for reuse across batches."""
        scheme = EncryptionScheme(self.key, self.token_map)
        scheme.indexer = self.indexer.saved()
        return scheme


def _apply_cipher(
    rows: DataFrame, input_columns: Sequence[str], cipher_fn: Callable[[str], str]
) -> tuple[DataFrame, list[str]]:
    """Apply one cipher call to binary columns; return the result and SQL for each column's slice."""
    concat_args = ", ".join(f"coalesce({name}, X'')" for name in input_columns)
    slice_exprs, start = [], "1"
    for name in input_columns:
        slice_exprs.append(f"substr(cipher_output, {start}, octet_length({name}))")
        start += f" + coalesce(octet_length({name}), 0)"
    return (
        with_columns_evaluated_once(
            rows, cipher_output=cipher_fn(f"concat({concat_args})")
        ),
        slice_exprs,
    )


def encrypt_columns(rows: DataFrame, key: bytes, **plaintexts: str) -> DataFrame:
    """Add the deterministic ciphertext of each SQL string expression, preserving nulls."""
    padded_exprs = {f"{name}_blocks": cipher.pad(f"{name}_text") for name in plaintexts}
    plaintext_df = with_columns_evaluated_once(
        rows, **{f"{name}_text": sql for name, sql in plaintexts.items()}
    )
    encrypted_df, slice_exprs = _apply_cipher(
        with_columns_evaluated_once(plaintext_df, **padded_exprs),
        list(padded_exprs),
        lambda b: cipher.ecb_encrypt(b, key),
    )
    encoded_exprs = (
        f"{cipher.to_base64(sql)} AS {name}"
        for name, sql in zip(plaintexts, slice_exprs)
    )
    return encrypted_df.selectExpr(*rows.columns, *encoded_exprs)


def decrypt_columns(rows: DataFrame, key: bytes, **ciphertexts: str) -> DataFrame:
    """Add the plaintext of each given ciphertext column.

    The plaintext is null unless re-encrypting it reproduces the stored value exactly, so truncated
    values and values encrypted with another key become null instead of failing the job.
    """
    decoded_exprs = {
        f"{name}_bytes": f"try_to_binary({col}, 'base64')"
        for name, col in ciphertexts.items()
    }
    validated_exprs = {
        f"{name}_blocks": (
            f"IF(octet_length({name}_bytes) % {cipher.BLOCK_BYTES} = 0"
            f" AND {cipher.to_base64(f'{name}_bytes')} = {column}, {name}_bytes, NULL)"
        )
        for name, column in ciphertexts.items()
    }
    blocks_df = with_columns_evaluated_once(
        with_columns_evaluated_once(rows, **decoded_exprs), **validated_exprs
    )
    decrypted_df, slice_exprs = _apply_cipher(
        blocks_df, list(validated_exprs), lambda b: cipher.ecb_decrypt(b, key)
    )
    padded_df = with_columns_evaluated_once(
        decrypted_df, **{f"{n}_padded": s for n, s in zip(ciphertexts, slice_exprs)}
    )
    plaintext_df = with_columns_evaluated_once(
        padded_df, **{n: cipher.unpad(f"{n}_padded") for n in ciphertexts}
    )
    return plaintext_df.selectExpr(*rows.columns, *ciphertexts)


def encrypt_identifiers(sessions_df: DataFrame, key: bytes) -> DataFrame:
    """Replace ``mac_address`` and ``access_point`` with ``mac_enc`` and ``ap_enc``.

    Values containing the padding character would not round-trip, so they become null.
    """
    mac_expr, ap_expr = (
        f"IF({cipher.contains_pad_char(name)}, NULL, {name})"
        for name in ("mac_address", "access_point")
    )
    encrypted_df = encrypt_columns(sessions_df, key, mac_enc=mac_expr, ap_enc=ap_expr)
    return encrypted_df.drop("mac_address", "access_point")


def encrypt_fields(sessions_df: DataFrame, key: bytes) -> DataFrame:
    """Add the ciphertexts ``c1``, ``c2`` and ``c4`` to sessions with ``start_s`` and ``end_s``."""
    return encrypt_columns(
        sessions_df, key, c1="mac_address", c2="access_point", c4=STAY_TEXT
    )


def stored_form(sessions_df: DataFrame, scheme: EncryptionScheme) -> DataFrame:
    """Convert each validated session to a store row, without a shuffle or streaming state."""
    indexed_df = scheme.indexer.with_token_list(sessions_df)
    return encrypt_fields(indexed_df, scheme.key).selectExpr(*STORE_SCHEMA)


def decrypt_fields(store_df: DataFrame, key: bytes) -> DataFrame:
    """Add plaintext ``mac_address``, ``access_point`` and ``stay``, each null if undecryptable."""
    return decrypt_columns(
        store_df, key, mac_address="c1", access_point="c2", stay="c4"
    )


def decrypt_sessions(store_df: DataFrame, key: bytes, domain: TimeDomain) -> DataFrame:
    """Add the decrypted identifiers, a ``readable`` flag and, for readable rows, the time bounds.

    A row is readable if it is the stored form of a valid session, ignoring its token list.
    """
    parsed_df = with_columns_evaluated_once(
        decrypt_fields(store_df, key),
        stay_start=parse_utc_text(f"substr(stay, 1, {UTC_TEXT_LENGTH})"),
        stay_end=parse_utc_text(f"substr(stay, {UTC_TEXT_LENGTH + 2})"),
    )
    is_readable = f"""
        (mac_address != '' AND access_point != '' AND substr(stay, {UTC_TEXT_LENGTH + 1}, 1) = ' '
         AND stay_start BETWEEN {domain.epoch_s} AND stay_end AND stay_end < {domain.horizon_s})
        IS TRUE"""
    return with_columns_evaluated_once(parsed_df, readable=is_readable).selectExpr(
        *store_df.columns,
        "mac_address",
        "access_point",
        "readable",
        "IF(readable, stay_start, NULL) AS start_s",
        "IF(readable, stay_end, NULL) AS end_s",
        f"IF(readable, {to_minute_offset('stay_start', domain)}, NULL) AS first_minute",
        f"IF(readable, {to_minute_offset('stay_end', domain)}, NULL) AS last_minute",
    )


def rekey(store_df: DataFrame, old_key: bytes, new_key: bytes) -> DataFrame:
    """Re-encrypt every row with the new key and add a ``rotated`` flag.

    A row with any value that fails to decrypt is left unchanged, so no row mixes keys.
    """
    decrypted_df = decrypt_fields(store_df, old_key)
    plaintexts = {"new_c1": "mac_address", "new_c2": "access_point", "new_c4": "stay"}
    can_rotate = " AND ".join(f"{column} IS NOT NULL" for column in plaintexts.values())
    select_exprs = (
        (
            f"IF({can_rotate}, new_{name}, {name}) AS {name}"
            if f"new_{name}" in plaintexts
            else name
        )
        for name in STORE_SCHEMA
    )
    return encrypt_columns(decrypted_df, new_key, **plaintexts).selectExpr(
        *select_exprs, f"{can_rotate} AS rotated"
    )
