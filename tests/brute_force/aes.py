"""Reference implementation of single-block AES-128, following FIPS 197. For tests only."""

from functools import cache, reduce
from operator import xor


@cache
def _gf256_multiply(a, b):
    product = 0
    while b:
        product ^= a if b & 1 else 0
        a = (a << 1) ^ (0x11B if a & 0x80 else 0)
        b >>= 1
    return product


def _compute_sbox_entry(byte):
    inverse = next(
        (other for other in range(256) if _gf256_multiply(byte, other) == 1), 0
    )
    return reduce(
        xor, ((inverse << n | inverse >> 8 - n) & 0xFF for n in range(5)), 0x63
    )


_SBOX = [_compute_sbox_entry(byte) for byte in range(256)]
_INV_SBOX = [_SBOX.index(byte) for byte in range(256)]


@cache
def _expand_key(key):
    expanded, round_constant = list(key), 1
    while len(expanded) < 176:
        word = expanded[-4:]
        if len(expanded) % 16 == 0:
            word = [_SBOX[byte] for byte in word[1:] + word[:1]]
            word[0] ^= round_constant
            round_constant = _gf256_multiply(round_constant, 2)
        expanded += map(xor, expanded[-16:-12], word)
    return [expanded[start : start + 16] for start in range(0, 176, 16)]


def _mix_columns(state, coeffs):
    return [
        reduce(
            xor,
            (
                _gf256_multiply(state[i - i % 4 + (i + n) % 4], c)
                for n, c in enumerate(coeffs)
            ),
        )
        for i in range(16)
    ]


@cache
def encrypt_block(block, key):
    initial_key, *round_keys = _expand_key(key)
    state = list(map(xor, block, initial_key))
    for round_no, round_key in enumerate(round_keys, 1):
        state = [_SBOX[state[5 * i % 16]] for i in range(16)]
        state = list(
            map(
                xor,
                _mix_columns(state, (2, 3, 1, 1)) if round_no < 10 else state,
                round_key,
            )
        )
    return bytes(state)


@cache
def decrypt_block(block, key):
    final_key, *round_keys = reversed(_expand_key(key))
    state = list(map(xor, block, final_key))
    for round_no, round_key in enumerate(round_keys, 1):
        state = [_INV_SBOX[state[13 * i % 16]] ^ round_key[i] for i in range(16)]
        state = _mix_columns(state, (14, 11, 13, 9)) if round_no < 10 else state
    return bytes(state)


def _gf128_multiply(a, b):
    product = 0
    for bit in reversed(range(128)):
        product ^= b * (a >> bit & 1)
        b = b >> 1 ^ (0xE1 << 120) * (b & 1)
    return product


def gcm_decrypt(payload, key, aad):
    """Decrypt an AES-GCM payload (nonce + ciphertext + tag). Return None if the tag is invalid."""
    if len(payload) < 28:
        return None
    nonce = payload[:12]
    ciphertext = payload[12:-16]
    tag = payload[-16:]
    counters = range(1, len(ciphertext) // 16 + 3)
    keystream = b"".join(
        encrypt_block(nonce + counter.to_bytes(4), key) for counter in counters
    )
    ghash_input = b"".join(part + bytes(-len(part) % 16) for part in (aad, ciphertext))
    ghash_input += (8 * len(aad)).to_bytes(8) + (8 * len(ciphertext)).to_bytes(8)
    digest = 0
    hash_subkey = int.from_bytes(encrypt_block(bytes(16), key))
    for i in range(0, len(ghash_input), 16):
        digest = _gf128_multiply(
            digest ^ int.from_bytes(ghash_input[i : i + 16]), hash_subkey
        )
    if digest ^ int.from_bytes(keystream[:16]) != int.from_bytes(tag):
        return None
    return bytes(a ^ b for a, b in zip(ciphertext, keystream[16:]))
