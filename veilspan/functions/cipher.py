"""AES and HMAC as Spark expressions.

The five-column store uses deterministic encryption, so equal plaintexts give equal ciphertexts:
AES-ECB over text padded with ``{``, base64-encoded. The sealed layout uses AES-GCM and
HMAC-SHA-256.
"""

import hashlib

PAD = "{"
BLOCK_BYTES = 16

# HMAC block size and inner and outer pad bytes, from RFC 2104.
_HMAC_BLOCK_BYTES = 64
_HMAC_INNER, _HMAC_OUTER = 0x36, 0x5C


def _literal(value: bytes) -> str:
    return f"X'{value.hex()}'"


def contains_pad_char(text: str) -> str:
    """Check whether ``text`` contains the pad character, which makes padding irreversible."""
    return f"contains({text}, '{PAD}')"


def pad(text: str) -> str:
    """Encode ``text`` as UTF-8 and pad it to a block boundary with 1 to 16 pad characters."""
    padded_size = f"(octet_length({text}) | {BLOCK_BYTES - 1}) + 1"
    return f"rpad(binary({text}), {padded_size}, binary('{PAD}'))"


def unpad(blocks: str) -> str:
    """Strip the padding and decode as UTF-8. Return null if the padding or encoding is invalid."""
    text = f"substring_index(string({blocks}), '{PAD}', 1)"
    return f"IF({pad(text)} = {blocks}, try_validate_utf8({text}), NULL)"


def to_base64(data: str) -> str:
    """Encode as base64 without the line breaks that Spark inserts every 76 characters."""
    return rf"replace(base64({data}), '\r\n', '')"


def ecb_encrypt(blocks: str, key: bytes) -> str:
    """Encrypt block-aligned data with AES-ECB. Spark always appends a PKCS padding block."""
    return f"aes_encrypt({blocks}, {_literal(key)}, 'ECB', 'PKCS')"


def ecb_decrypt(blocks: str, key: bytes) -> str:
    """Decrypt arbitrary AES-ECB blocks, first appending the padding block that Spark expects."""
    padding_block = ecb_encrypt(_literal(b""), key)
    return f"aes_decrypt(concat({blocks}, {padding_block}), {_literal(key)}, 'ECB', 'PKCS')"


def gcm_encrypt(plaintext: str, key: bytes, aad: str) -> str:
    """Encrypt with AES-GCM, using a random nonce and ``aad`` as additional authenticated data."""
    return f"aes_encrypt({plaintext}, {_literal(key)}, 'GCM', 'NONE', X'', {aad})"


def gcm_decrypt(ciphertext: str, key: bytes, aad: str) -> str:
    """Decrypt to a string. Return null if the ciphertext was altered or the key or AAD is wrong."""
    return f"string({gcm_decrypt_bytes(ciphertext, key, aad)})"


def gcm_decrypt_bytes(ciphertext: str, key: bytes, aad: str) -> str:
    """Decrypt to binary. Return null if authentication fails."""
    return f"try_aes_decrypt({ciphertext}, {_literal(key)}, 'GCM', 'NONE', {aad})"


def hmac_hex(text: str, key: bytes) -> str:
    """Compute the HMAC-SHA-256 of ``text`` as lowercase hex."""
    if len(key) > _HMAC_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_HMAC_BLOCK_BYTES, b"\0")
    inner_key = _literal(bytes(byte ^ _HMAC_INNER for byte in padded_key))
    outer_key = _literal(bytes(byte ^ _HMAC_OUTER for byte in padded_key))
    return f"sha2(concat({outer_key}, unhex(sha2(concat({inner_key}, binary({text})), 256))), 256)"
