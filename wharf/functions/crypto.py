"""AES values stored as hex text, with the key doubling as the IV.

Settings and sensitive columns arrive encrypted with AES in CBC mode,
PKCS5 padding, a 16-byte key that is also the initialisation vector, and
written as hex.  Spark's ``aes_decrypt`` expects the IV in front of the
cipher text, so the key bytes are prepended; ``try_aes_decrypt`` returns
NULL for values that do not decrypt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_bytes(key: str) -> Column:
    if len(key.encode("utf-8")) not in (16, 24, 32):
        raise ValueError("AES key must be 16, 24 or 32 bytes")
    return F.lit(key).cast("binary")


def decrypt_hex(c: Column, key: str) -> Column:
    """Decrypt hex cipher text to UTF-8 text; NULL stays NULL, bad values give NULL."""
    k = _key_bytes(key)
    plain = F.try_aes_decrypt(F.concat(k, F.unhex(c)), k, F.lit("CBC"), F.lit("PKCS"))
    return plain.cast("string")


def encrypt_hex(c: Column, key: str) -> Column:
    """The inverse of :func:`decrypt_hex`: upper-case hex of the cipher text."""
    k = _key_bytes(key)
    sealed = F.aes_encrypt(c, k, F.lit("CBC"), F.lit("PKCS"), k)
    # aes_encrypt puts the IV first; the stored form holds only the cipher text.
    return F.upper(F.hex(F.substring(sealed, 17, 1 << 30)))


def decrypt_columns(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Decrypt the named hex-encoded columns of ``df`` in place, keeping column order."""
    wanted = set(columns)
    return df.select(*[decrypt_hex(F.col(c), key).alias(c) if c in wanted else F.col(c) for c in df.columns])
