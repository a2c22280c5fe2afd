"""Secret keys held by the trusted side."""

from __future__ import annotations

import base64
import json
import os
import secrets
from dataclasses import dataclass
from pathlib import Path

KEYS_ENV_VAR = "VEILSPAN_KEYS"

AES_KEY_BYTES = (16, 24, 32)
MIN_SECRET_BYTES = 16
KEY_NAMES = ("store", "next_store", "seal_values", "seal_tags", "seal_tokens", "noise")
TEXT_SEAL_KEY_NAMES = (
    "text_values",
    "text_device_tags",
    "text_place_tags",
    "text_tokens",
)


def _check_aes_key(name: str, key: bytes) -> None:
    if len(key) not in AES_KEY_BYTES:
        raise ValueError(f"the {name} key must have 16, 24 or 32 bytes")


def _check_secret(name: str, key: bytes) -> None:
    if len(key) < MIN_SECRET_BYTES:
        raise ValueError(f"the {name} key must have at least {MIN_SECRET_BYTES} bytes")


@dataclass(frozen=True, repr=False)
class SealKeys:
    """Keys for the sealed layout, one per purpose, so a search client doesn't need all of them."""

    values: bytes
    tags: bytes
    tokens: bytes

    def __post_init__(self) -> None:
        _check_aes_key("value", self.values)
        _check_secret("tag", self.tags)
        _check_secret("token", self.tokens)
        if len({self.values, self.tags, self.tokens}) < 3:
            raise ValueError("values, tags and tokens each need a key of their own")


@dataclass(frozen=True, repr=False)
class TextSealKeys:
    """Keys for a sealed store with text columns, which uses a separate tag key per column."""

    values: bytes
    device_tags: bytes
    place_tags: bytes
    tokens: bytes

    def __post_init__(self) -> None:
        _check_aes_key("value", self.values)


@dataclass(frozen=True, repr=False)
class Keyring:
    """All keys for one site.

    ``store`` encrypts the five-column store and ``next_store`` replaces it at the next rotation.
    ``noise`` seeds the noise added to published counts. ``text_seal`` is only required to audit a
    sealed store with text columns.
    """

    store: bytes
    next_store: bytes
    seal: SealKeys
    noise: bytes
    text_seal: TextSealKeys | None = None

    def __post_init__(self) -> None:
        _check_aes_key("store", self.store)
        _check_aes_key("next store", self.next_store)
        _check_secret("noise", self.noise)

    @classmethod
    def from_json(cls, text: str) -> Keyring:
        """Parse base64 keys from JSON: ``KEY_NAMES`` and, optionally, ``TEXT_SEAL_KEY_NAMES``."""
        encoded = json.loads(text)
        optional_names = (
            TEXT_SEAL_KEY_NAMES if encoded.keys() & TEXT_SEAL_KEY_NAMES else ()
        )
        names = (*KEY_NAMES, *optional_names)
        if missing := [name for name in names if name not in encoded]:
            raise ValueError(f"the key file lacks: {', '.join(missing)}")
        keys = {name: base64.b64decode(encoded[name], validate=True) for name in names}
        seal = SealKeys(keys["seal_values"], keys["seal_tags"], keys["seal_tokens"])
        text_seal = (
            TextSealKeys(*map(keys.get, optional_names)) if optional_names else None
        )
        return cls(keys["store"], keys["next_store"], seal, keys["noise"], text_seal)

    @classmethod
    def from_environment(cls) -> Keyring:
        """Load the key file at ``VEILSPAN_KEYS``, or the public sample keys if it is ``sample``."""
        if not (source := os.environ.get(KEYS_ENV_VAR)):
            raise ValueError(
                f"pass settings with keys, or name a key file in {KEYS_ENV_VAR}"
            )
        return (
            SAMPLE_KEYS
            if source == "sample"
            else cls.from_json(Path(source).read_text())
        )


def generate_key_file_text() -> str:
    """Return the JSON contents of a key file with newly generated random keys."""
    keys = {
        name: base64.b64encode(secrets.token_bytes(32)).decode() for name in KEY_NAMES
    }
    return json.dumps(keys, indent=2) + "\n"


# Publicly known keys made of sequential bytes. They decrypt the sample tables and are not secure.
SAMPLE_KEYS = Keyring(
    store=bytes(range(16)),
    next_store=bytes(range(16, 32)),
    seal=SealKeys(
        values=bytes(range(32, 64)), tags=bytes(range(64, 96)), tokens=bytes(range(32))
    ),
    noise=bytes(range(96, 128)),
    text_seal=TextSealKeys(
        values=bytes(range(32, 48)),
        device_tags=bytes(range(64, 96)),
        place_tags=bytes(range(96, 128)),
        tokens=bytes(range(32)),
    ),
)
