"""Validate raw price provider responses and extract their prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatline.functions.json_values import (
    is_json_true,
    json_integer,
    json_key,
    json_number,
    with_json_object,
)
from karatline.functions.text import strip
from karatline.operators.frames import with_columns_once
from karatline.rules import MAIN_METALS

ACCEPTED = "accepted"
# Listed in evaluation order.
OUTCOMES = ("no_response", "http_error", "unreadable", "api_error", ACCEPTED)

_HEADER_FIELDS = ("success", "timestamp")
# The provider keys each USD price by this prefix followed by the metal symbol.
_RATE_PREFIX = "USD"
# Supported timestamp range (years 1 to 9999), in epoch seconds.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def validate_polls(responses: DataFrame) -> DataFrame:
    """Add `outcome`, `api_timestamp` and a `rates` map to each response."""
    parsed = with_json_object(
        responses, "body", "_whole", _HEADER_FIELDS, objects=["rates"]
    )
    # A body is still readable if `rates` is not an object, so retry failed parses with only the header fields.
    parsed = with_json_object(
        parsed, F.when(F.col("_whole").isNull(), F.col("body")), "_head", _HEADER_FIELDS
    )
    body = F.coalesce(F.col("_whole").dropFields("rates"), "_head")
    epoch_seconds = json_integer(body["timestamp"])
    outcome = (
        F.when(F.col("http_status").isNull(), "no_response")
        .when(F.col("http_status") >= 400, "http_error")
        .when(body.isNull(), "unreadable")
        .when(~is_json_true(body["success"]), "api_error")
        .otherwise(ACCEPTED)
    )
    quoted_at = F.when(
        (epoch_seconds != 0) & epoch_seconds.between(*_EPOCH_RANGE),
        F.timestamp_seconds(epoch_seconds),
    )
    validated = with_columns_once(
        parsed, outcome=outcome, api_timestamp=quoted_at, rates=F.col("_whole.rates")
    )
    return validated.drop("_whole", "_head")


def explode_requested_prices(
    polls: DataFrame,
    default_metals: Sequence[str] = MAIN_METALS,
    keep_repeats: bool = True,
) -> DataFrame:
    """Explode validated polls into one row per requested symbol, with the returned price.

    `listed` indicates whether an accepted response has a rate for the metal, and `price_usd` is
    that rate if it is numeric. A rejected poll or an empty symbol list produces one row with a
    null metal, so that every poll is preserved.
    """
    raw_symbols = F.split(F.coalesce("metals", F.lit(",".join(default_metals))), ",")
    symbols = F.array_remove(F.transform(raw_symbols, strip), "")
    requested_symbols = F.when(
        F.col("outcome") == ACCEPTED,
        symbols if keep_repeats else F.array_distinct(symbols),
    )
    rate_key = json_key(F.concat(F.lit(_RATE_PREFIX), F.col("metal")))
    return (
        polls.select(
            "*", F.posexplode_outer(requested_symbols).alias("entry_no", "metal")
        )
        .withColumn("rate", F.try_element_at("rates", rate_key))
        .withColumn(
            "listed",
            F.col("rate").isNotNull()
            | F.map_contains_key("rates", rate_key).eqNullSafe(True),
        )
        .withColumn("price_usd", json_number(F.col("rate")))
        .drop("rate", "rates", "body", "metals")
    )
