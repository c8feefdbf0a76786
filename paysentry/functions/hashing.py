"""Hash-derived placeholder customer attributes.

These stand in for real customer data (PEP screening, account opening date,
KYC tier) and are computed from the MD5 digest of the account id.  A caller's
account table can override them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hex_to_long(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("long")


def md5_mod100(text: Column) -> Column:
    """The 128-bit MD5 digest of ``text`` as an unsigned integer, mod 100.

    The digest is split into four 32-bit words a, b, c, d; since 2^32, 2^64
    and 2^96 are 96, 16 and 36 mod 100, the value is (36a + 16b + 96c + d)
    mod 100, which stays within a long.
    """
    digest = F.md5(text)
    words = [_hex_to_long(F.substring(digest, 1 + 8 * i, 8)) for i in range(4)]
    return F.pmod(words[0] * 36 + words[1] * 16 + words[2] * 96 + words[3], F.lit(100)).cast("int")


def pep_bucket(account_id: Column) -> Column:
    return md5_mod100(account_id)


def is_pep(account_id: Column) -> Column:
    """Placeholder PEP screen: the digest bucket is below 2."""
    return pep_bucket(account_id) < 2


def account_age_days(account_id: Column) -> Column:
    """Placeholder account age: first 6 hex digits of the digest mod 3000, plus 30."""
    return (F.pmod(_hex_to_long(F.substring(F.md5(account_id), 1, 6)), F.lit(3000)) + 30).cast("int")


def kyc_level(account_id: Column) -> Column:
    """Placeholder KYC tier from the first 4 hex digits of MD5(id + 'kyc'), mod 100."""
    bucket = F.pmod(_hex_to_long(F.substring(F.md5(F.concat(account_id, F.lit("kyc"))), 1, 4)), F.lit(100))
    return F.when(bucket < 20, "BASIC").when(bucket < 70, "STANDARD").otherwise("ENHANCED")
