"""Exact amount conversions as column expressions.

Amounts are base units with 18 implied decimals.  Spark's decimal division
keeps only a few decimals and a cast silently rounds, so every conversion
here works on digit text and casts only when the value provably fits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..constants import DECIMALS

BASE = T.DecimalType(38, 0)
TOKENS = T.DecimalType(38, 18)

_DIGITS = r"^[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_units(text) -> Column:
    """Decimal text of base units to decimal(38,0); null unless all ASCII
    digits with a value below 10^38."""
    t = _col(text)
    significant = F.regexp_replace(t, r"^0+", "")
    return F.when(t.rlike(_DIGITS) & (F.length(significant) <= 38), t.try_cast(BASE))


def tokens_text(amount) -> Column:
    """Exact token text of a base-unit amount: integer part without leading
    zeros, a point and exactly 18 decimals.  Works for any digit text,
    including values wider than 38 digits, and for negative amounts."""
    a = _col(amount).cast("string")
    negative = a.startswith("-")
    digits = F.regexp_replace(a, "^-", "")
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(DECIMALS + 1)), "0")
    whole = F.substring(padded, F.lit(1), F.length(padded) - DECIMALS)
    frac = F.substring(padded, F.length(padded) - (DECIMALS - 1), F.lit(DECIMALS))
    body = F.concat(whole, F.lit("."), frac)
    return F.when(a.isNotNull(), F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body))


def tokens(amount) -> Column:
    """Base units to decimal(38,18) tokens, exactly; null when the amount is
    10^20 or more and so does not fit."""
    a = _col(amount)
    fits = F.abs(a.cast(BASE)) < F.lit(str(10**20)).cast(BASE)
    return F.when(fits, tokens_text(a).cast(TOKENS))


_ASCII_BLANKS = " \t\n\r\f\u000b"
_TOKEN_FORM = r"^([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"


def parse_tokens(text) -> tuple[Column, Column]:
    """Typed token text to base units.

    Returns ``(amount, reason)``.  The accepted form is ASCII digits with an
    optional point and 1 to 18 decimals, or a point and 1 to 18 decimals,
    after trimming ASCII blanks.  ``reason`` is null when accepted, else
    ``null_or_empty``, ``malformed``, ``too_many_decimals`` or ``too_large``.
    """
    raw = _col(text)
    t = F.btrim(raw, F.lit(_ASCII_BLANKS))
    whole = F.regexp_extract(t, r"^([0-9]*)", 1)
    frac = F.regexp_extract(t, r"\.([0-9]*)\z", 1)
    scaled = F.concat(whole, F.rpad(frac, DECIMALS, "0"))
    significant = F.regexp_replace(scaled, r"^0+", "")
    reason = (
        F.when(raw.isNull() | (F.length(t) == 0), F.lit("null_or_empty"))
        .when(~t.rlike(_TOKEN_FORM), F.lit("malformed"))
        .when(F.length(frac) > DECIMALS, F.lit("too_many_decimals"))
        .when(F.length(significant) > 38, F.lit("too_large"))
    )
    amount = F.when(reason.isNull(), scaled.try_cast(BASE))
    return amount, reason


def hex_uint256_text(hex64) -> Column:
    """64 hex digits (no prefix) read as an unsigned 256-bit integer, as
    decimal text without leading zeros.

    The value is built by Horner's rule from eight 32-bit limbs into five
    base-10^18 limbs held as decimal(38,0), carrying after each step, so the
    whole conversion stays one SQL expression.
    """
    h = F.lower(_col(hex64))
    limbs = F.transform(
        F.sequence(F.lit(0), F.lit(7)),
        lambda i: F.conv(F.substring(h, i * 8 + 1, 8), 16, 10).cast(BASE),
    )
    two32 = F.lit(4294967296).cast(BASE)
    base18 = F.lit(10**18).cast(BASE)
    zero = F.lit(0).cast(BASE)

    def add_limb(acc, limb):
        start = F.struct(F.array().cast(T.ArrayType(BASE)).alias("out"), limb.alias("carry"))

        def carry_step(s, k):
            t = (F.element_at(acc, k + 1) * two32 + s["carry"]).cast(BASE)
            low = F.pmod(t, base18).cast(BASE)
            # Without the remainder the division is exact; with it, it would round.
            return F.struct(
                F.concat(s["out"], F.array(low)).alias("out"),
                ((t - low).cast(BASE) / base18).cast("bigint").cast(BASE).alias("carry"),
            )

        return F.aggregate(F.sequence(F.lit(0), F.lit(4)), start, carry_step, lambda s: s["out"])

    limbs18 = F.aggregate(limbs, F.array_repeat(zero, 5), add_limb)
    text = F.concat_ws("", F.reverse(F.transform(limbs18, lambda d: F.lpad(d.cast("string"), 18, "0"))))
    return F.regexp_replace(text, r"^0+(?=.)", "")


def negated(amount) -> Column:
    """The amount with the other sign.  Spark's minus sign rounds decimals to
    34 digits; its subtraction is exact."""
    return (F.lit(0).cast(BASE) - _col(amount).cast(BASE)).cast(BASE)


def parts(amount) -> tuple[Column, Column]:
    """All digits of a decimal(38,0) amount but the last 18, and the last 18."""
    value, unit = _col(amount).cast(BASE), F.lit(10**18).cast(BASE)
    low = (value % unit).cast(BASE)
    return ((value - low).cast(BASE) / unit).cast(BASE), low


def from_parts(high: Column, low: Column) -> Column:
    """The amount whose parts are given, or sums of them; null if it does not fit."""
    unit = F.lit(10**18).cast(BASE)
    carry, low = parts(low)
    high = (high + carry).cast(BASE)
    # Both parts get the sign of the sum, so neither goes beyond it.
    shift = F.when((high < 0) & (low > 0), 1).when((high > 0) & (low < 0), -1).otherwise(0)
    high, low = high + shift, low - shift * unit
    return F.try_add(F.try_multiply(high.cast(BASE), unit), low.cast(BASE)).try_cast(BASE)


def below_zero(high: Column, low: Column) -> Column:
    """Whether the amount with these parts, or sums of them, is negative,
    also where it does not fit 38 digits."""
    unit = F.lit(10**18).cast(BASE)
    rest = F.pmod(low.cast(BASE), unit).cast(BASE)
    return high + ((low - rest).cast(BASE) / unit).cast(BASE) < 0


def exact_sum(amount, window=None) -> Column:
    """Sum of decimal(38,0) amounts, null only if the sum itself does not fit
    or there is nothing to add.  The last 18 digits and the rest are summed apart, so sums
    on the way may exceed 38 digits."""
    high, low = (F.sum(part) for part in parts(amount))
    if window is not None:
        high, low = high.over(window), low.over(window)
    return from_parts(high, low)
