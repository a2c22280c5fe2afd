"""Encrypt WiFi session logs and run time-range queries over the encrypted table."""

from veilspan.domain import TimeDomain
from veilspan.keys import Keyring, SealKeys

__all__ = ["Keyring", "SealKeys", "TimeDomain"]
