"""Column expressions shared by the jobs. All are built-in Spark functions, so they stay in the JVM.

Rounding and text formats are spelled out here once because scores, alerts and reports must agree
on them digit for digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def round_half_up(col: Column, digits: int) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d``: the one rounding of stored scores and report figures."""
    scale = float(10**digits)
    return F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def round4(col: Column) -> Column:
    """Scores are kept at four decimals, rounded half up."""
    return round_half_up(col, 4)


SPLITTER = 134217729.0  # 2^27 + 1: splits a double into two halves of at most 26 bits


def exact_round(x: Column, digits: int, ties: str = "up") -> Column:
    """``round(|x| * 10^digits)`` as a long, decided on the exact binary value of ``x``.

    Ties go up (away from zero) or to the even neighbour. ``|x| * 10^d`` is estimated in double;
    the candidate is then checked against its two neighbouring tie points exactly: ``|x|`` is
    split into two halves whose products with ``2 * 10^d`` are exact, and the sign of
    ``(hi - tie) + lo`` is exact because ``hi - tie`` is (the two are close). Valid for
    ``digits`` up to 10.
    """
    a = F.abs(x)
    scale = float(10**digits)
    twice = float(2 * 10**digits)
    guess = F.floor(a * F.lit(scale) + F.lit(0.5))
    c = a * F.lit(SPLITTER)
    high = c - (c - a)
    low = a - high
    hi, lo = high * F.lit(twice), low * F.lit(twice)

    def against(tie_twice: Column) -> Column:
        return F.signum((hi - tie_twice.cast("double")) + lo)

    below = against(guess * 2 - 1)
    above = against(guess * 2 + 1)

    def tie(lower: Column, upper: Column) -> Column:
        return upper if ties == "up" else F.when(F.pmod(lower, F.lit(2)) == 0, lower).otherwise(upper)

    return (F.when(below < 0, guess - 1)
            .when(below == 0, tie(guess - 1, guess))
            .when(above > 0, guess + 1)
            .when(above == 0, tie(guess, guess + 1))
            .otherwise(guess)).cast("long")


def _fixed_text(x: Column, digits: int, ties: str) -> Column:
    k = exact_round(x, digits, ties)
    if digits == 0:
        body = k.cast("string")
    else:
        unit = 10**digits
        body = F.concat((k / F.lit(unit)).cast("long").cast("string"), F.lit("."),
                        F.lpad(F.pmod(k, F.lit(unit)).cast("string"), digits, "0"))
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string")) \
        .otherwise(F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), body))


def fixed_half_even(col: Column, digits: int) -> Column:
    """Text of a double at ``digits`` decimals, rounding its exact binary value, ties to even
    (as Python's ``format(x, '.nf')``)."""
    return _fixed_text(col, digits, "even")


def fixed_half_up(col: Column, digits: int) -> Column:
    """Text of a double at ``digits`` decimals, rounding its exact binary value, ties away from
    zero (as JavaScript's ``toFixed``)."""
    return _fixed_text(col, digits, "up")


def days_between_floor(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, floored, so an hour before counts as -1."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def days_between_trunc(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return (diff / F.lit(MICROS_PER_DAY)).cast("long")


def at_least_tiers(value: Column, tiers: Sequence[tuple[float, float]], floor_value: float) -> Column:
    """First tier whose lower bound ``value`` reaches (``>=``), else ``floor_value``; null gives floor."""
    out = F.lit(floor_value)
    for bound, factor in reversed(tiers):
        out = F.when(value >= F.lit(bound), F.lit(factor)).otherwise(out)
    return out


def at_most_tiers(value: Column, tiers: Sequence[tuple[float, float]], floor_value: float) -> Column:
    """First tier whose upper bound ``value`` stays within (``<=``), else ``floor_value``."""
    out = F.lit(floor_value)
    for bound, factor in reversed(tiers):
        out = F.when(value <= F.lit(bound), F.lit(factor)).otherwise(out)
    return out


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when ``den`` is 0, negative or null."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


LIMBS = 9
LIMB_BASE = 1_000_000_000
CHUNK_BITS = 16
CHUNKS = 256 // CHUNK_BITS


def _limbs(value: int) -> list[int]:
    """Base-10^9 digits of ``value``, least significant first, padded to ``LIMBS``."""
    return [value // LIMB_BASE**p % LIMB_BASE for p in range(LIMBS)]


def with_hex_word_decimal(df: DataFrame, word: str, out: str) -> DataFrame:
    """Add ``out``: exact decimal text of the 64-digit (256-bit) unsigned hex word in ``word``.

    ``conv`` stops at 64 bits, so the word is read as four signed 64-bit quarters and cut into
    sixteen 16-bit chunks with shifts and masks. Each base-10^9 digit of the result is the sum
    over chunks of chunk times the matching digit of 2^(16 i) (at most 16 products below
    2^16 * 10^9, so it fits a long); a carry pass from the least significant digit finishes.
    Three projections of long arithmetic, all in generated code. No leading zeros are kept
    ('0' for zero).
    """
    text = f"lower(`{word}`)"
    quarters = {f"_{out}_q{k}": F.expr(f"cast(conv(substr({text}, {49 - 16 * k}, 16), 16, -10) as bigint)")
                for k in range(4)}

    def chunk(i: int) -> str:
        return f"(shiftright(`_{out}_q{i // 4}`, {16 * (i % 4)}) & 65535)"

    weights = [_limbs(1 << (CHUNK_BITS * i)) for i in range(CHUNKS)]
    sums = {}
    for p in range(LIMBS):
        terms = [f"{chunk(i)} * {weights[i][p]}" for i in range(CHUNKS) if weights[i][p]]
        sums[f"_{out}_s{p}"] = F.expr(" + ".join(terms) if terms else "cast(0 as bigint)")
    digits, carry = [], "0"
    for p in range(LIMBS):
        value = f"(`_{out}_s{p}` + {carry})"
        digits.append(f"lpad(cast({value} % {LIMB_BASE} as string), 9, '0')")
        carry = f"({value} div {LIMB_BASE})"
    joined = F.expr(f"concat({', '.join(reversed(digits))})")
    return (df.withColumns(quarters).withColumns(sums)
            .withColumn(out, F.regexp_replace(joined, "^0+(?=.)", ""))
            .drop(*quarters, *sums))


def hex_word_fits_long(word: Column) -> Column:
    """True when a 64-digit hex word is at most 2^63 - 1."""
    w = F.lower(word)
    return (F.substring(w, 1, 48) == F.lit("0" * 48)) & (F.substring(w, 49, 1) <= F.lit("7"))


def hex_word_to_long(word: Column) -> Column:
    """Value of a 64-digit hex word known to fit a signed long."""
    return F.conv(F.substring(F.lower(word), 49, 16), 16, 10).cast("long")


def short_address(address: Column) -> Column:
    """``0x1234...abcd``: the first six and last four characters."""
    return F.concat(F.substring(address, 1, 6), F.lit("..."), F.substring(address, -4, 4))


def usd_text(amount: Column) -> Column:
    """``$1.2M``, ``$3.4K`` or ``$56``: one decimal for thousands and millions, half up; a
    missing amount shows as a dash."""
    return (
        F.when(amount.isNull(), F.lit("\u2014"))
        .when(amount >= 1_000_000, F.concat(F.lit("$"), fixed_half_up(amount / 1_000_000, 1), F.lit("M")))
        .when(amount >= 1_000, F.concat(F.lit("$"), fixed_half_up(amount / 1_000, 1), F.lit("K")))
        .otherwise(F.concat(F.lit("$"), fixed_half_up(amount, 0)))
    )


def shown_price(price: Column) -> Column:
    """Price as lists show it: four decimals, and 0 or unknown as null."""
    return F.when(price.isNull() | (price == 0), F.lit(None).cast("double")).otherwise(round4(price))
