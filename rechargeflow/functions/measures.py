"""The measures of one fact: success flag, amount and latency.

Only the business status decides success, and only exactly ``0000`` counts;
an absent, null or padded status is a failure. A failure adds an order but no
money and no latency. Money is kept as ``decimal(18,2)`` so sums are exact and
do not depend on the order of addition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rechargeflow.schema import AMOUNT_TYPE, SUCCESS_CODE

# Plain decimal text: optional sign, digits with an optional fraction; no exponent, no spaces.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_success(business_result: Column) -> Column:
    """True only for the exact success code; never null."""
    return business_result.eqNullSafe(F.lit(SUCCESS_CODE))


def is_decimal_text(fee: Column) -> Column:
    """True when the fee is a plain decimal number that fits the amount type; never null."""
    return F.coalesce(
        fee.rlike(_DECIMAL_TEXT) & fee.try_cast(AMOUNT_TYPE).isNotNull(), F.lit(False)
    )


def charge_amount(success: Column, fee: Column) -> Column:
    """The fee rounded to 2 places on success, else 0; a failure's fee is never read."""
    return F.when(success, fee.try_cast(AMOUNT_TYPE)).otherwise(
        F.lit(0).cast(AMOUNT_TYPE)
    )


def success_latency_ms(success: Column, start: Column, end: Column) -> Column:
    """End minus start in milliseconds on success, else 0; negative values are kept."""
    return F.when(success, F.unix_millis(end) - F.unix_millis(start)).otherwise(
        F.lit(0).cast("bigint")
    )
