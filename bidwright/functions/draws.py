"""Random draws made from a row's key, so that they repeat across runs, retries and layouts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    unhex,
    xxhash64,
)

HASH_BITS = 52


def hash_to_integer(keys: Sequence[str], seed: int, purpose: str) -> Column:
    """A uniform whole number below ``2 ** DRAW_BITS``, independent between purposes."""
    return shiftrightunsigned(xxhash64(lit(f"{purpose}|{seed}"), *keys), 64 - HASH_BITS)


def hash_to_uniform(keys: Sequence[str], seed: int, purpose: str) -> Column:
    """A uniform number in [0, 1), independent between purposes."""
    return hash_to_integer(keys, seed, purpose) / float(1 << HASH_BITS)


def seeded_md5(keys: Sequence[str], seed: int) -> Column:
    """The MD5 of ``key|key|seed``, which any other tool can reproduce.

    It is given as bytes, which sort like the hexadecimal form and shuffle at half its size.
    """
    return unhex(md5(concat_ws("|", *keys, lit(str(seed)))))


def digest_to_fraction(digest: Column | str) -> Column:
    """Where a digest lies among all digests, as a number in [0, 1)."""
    return conv(F.hex(substring(digest, 1, 4)), 16, 10).cast("double") / float(1 << 32)
