"""Hash digests used as compact join keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    nvl,
    octet_length,
    sha2,
    substring,
    unhex,
)

from selfsame.model import IDENTITY_COLUMNS


def identity_digest() -> Column:
    """Return a collision-resistant digest of the identity columns: SHA-256 truncated to 128 bits.

    The input is prefixed with the value lengths, so null differs from empty and separators in values are unambiguous.
    """
    lengths = (
        nvl(octet_length(column), lit(-1)).cast("string") for column in IDENTITY_COLUMNS
    )
    return unhex(
        substring(sha2(concat_ws(":", *lengths, *IDENTITY_COLUMNS), 256), 1, 32)
    ).alias("identity_digest")
