"""Text cleaning, number formatting and deterministic identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def format_fixed_point(number: Column, scale: int) -> Column:
    """Format a number to exactly `scale` decimal places, rounding half away from zero, with no negative zero."""
    # Casting to decimal is fast but limited to 38 digits; fall back to printf beyond that.
    return F.coalesce(
        number.try_cast(f"decimal(38,{scale})").cast("string"),
        F.when(number.isNotNull(), F.format_string(f"%.{scale}f", number)),
    )


def stable_id(namespace: str, *key_cols: Column | str) -> Column:
    """Return a deterministic, UUID-formatted id derived from `namespace` and `key_cols`.

    A row therefore keeps its id across task and job retries. The values are hashed
    as a JSON array so that nulls and field boundaries affect the hash.
    """
    values = [F.col(col) if isinstance(col, str) else col for col in key_cols]
    digest = F.md5(
        F.to_json(
            F.array(F.lit(namespace), *(value.cast("string") for value in values))
        )
    )
    for hyphen_offset in (20, 16, 12, 8):
        digest = F.overlay(digest, F.lit("-"), hyphen_offset + 1, 0)
    return digest
