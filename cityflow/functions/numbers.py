"""Exact numeric aggregates that cost no more than a plain sum.

An exact mean is a two-stage aggregation. First, ``exact_sum`` computes a partial sum for each
``magnitude``, which for sensor readings yields a single row per group. Then ``rounded_mean``
combines the partial sums using arbitrary-precision arithmetic with *limbs* of nine decimal digits
(indexed by ``place`` in the SQL). This covers every finite double, so the result is independent
of row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, call_function, coalesce, expr, lit

from cityflow.functions.binding import let

_WIDE, _PLACE = "decimal(38, 0)", "1000000000"


def magnitude(column: str) -> Column:
    """Return the limb index of a double's last printed digit. Limb 0 starts at the ones digit."""
    limb_index = f"int(floor({_last_digit_exponent(column)} / 9))"
    return expr(f"if({_needs_string_conversion(column)}, {limb_index}, -1)").alias(
        "magnitude"
    )


def exact_sum(column: str) -> Column:
    """Sum the decimal representations of doubles of one ``magnitude``, in units of that limb.

    Casting a double to a string is slow, so small values with up to two decimal places are summed
    as integer hundredths.
    """
    digits = f"replace(substring_index(string(`{column}`), 'E', 1), '.')"
    scaled = f"concat({digits}, repeat('0', pmod({_last_digit_exponent(column)}, 9)))"
    decimal_sum = f"sum(if({_needs_string_conversion(column)}, CAST({scaled} AS decimal(28, 0)), NULL))"
    hundredths_sum = f"sum(if({_needs_string_conversion(column)}, 0, bigint(rint(`{column}` * 100))))"
    terms = f"coalesce({decimal_sum}, 0)", f"coalesce({hundredths_sum}, 0) * 10000000BD"
    return expr(f"CAST({' + '.join(terms)} AS {_WIDE})")


def rounded_mean(sum_column: str, count_column: str, scale: int) -> Column:
    """Compute the mean from the ``exact_sum`` and count of each ``magnitude``.

    The result is rounded to ``scale`` decimal places, with ties rounded away from zero.
    """
    rounding_offset = f"if(place = -1, n * {5 * 10 ** (8 - scale)}BD, 0)"
    min_limb = "least(array_min(map_keys(sums)), -1)"

    def propagate_carries(sign: str, offset: str = "0") -> str:
        """Build SQL for the sum's limbs, most significant first, and carry (-1 if negative)."""
        limb_sum = f"CAST({sign} * coalesce(sums[place], 0) + {offset} + done.carry AS {_WIDE})"
        step = f"""named_struct(
            'digits', array_prepend(done.digits, bigint(pmod(amount, {_PLACE}))),
            'carry', CAST((amount - pmod(amount, {_PLACE})) / {_PLACE} AS {_WIDE}))"""
        return f"""aggregate(
            sequence({min_limb}, greatest(array_max(map_keys(sums)), 0) + 4),
            named_struct('digits', CAST(array() AS array<bigint>), 'carry', CAST(0 AS {_WIDE})),
            (done, place) -> {let("amount", limb_sum, step)})"""

    dividend = f"(done.rest * {_PLACE}BD + digit)"
    quotient = f"""aggregate(
        {propagate_carries("sign", rounding_offset)}.digits,
        named_struct('text', '', 'rest', 0L),
        (done, digit) -> named_struct(
            'text', concat(done.text, lpad(string({dividend} DIV n), 9, '0')),
            'rest', bigint({dividend} % n))).text"""
    num_digits = f"length(text) + 9 * {min_limb} + {scale}"
    mean = let(
        "text",
        quotient,
        f"sign * double(concat(left(text, {num_digits}), 'E-{scale}')) + 0",
    )
    mean = let("sign", f"if({propagate_carries('1')}.carry < 0, -1, 1)", mean)
    mean = let("n", f"sum(`{count_column}`)", f"if(n > 0, {mean}, NULL)")
    partial_sums = f"map_from_entries(collect_list(struct(magnitude, `{sum_column}`)))"
    return expr(let("sums", partial_sums, mean))


def _needs_string_conversion(column: str) -> str:
    """Build a SQL predicate for values too large or too precise to sum as integer hundredths.

    All other values can be summed as bigints over 9 * 10^13 rows without overflow.
    """
    return f"abs(`{column}`) >= 1000 OR rint(`{column}` * 100) / 100 <> `{column}`"


def _last_digit_exponent(column: str) -> str:
    text = f"string(`{column}`)"
    fraction = f"substring_index(substring_index({text}, 'E', 1), '.', -1)"
    return f"(int(coalesce(get(split({text}, 'E'), 1), '0')) - length({fraction}))"


def count_distinct_small(value: Column) -> Column:
    """Count distinct integers from 0 to 63, using a 64-bit bitmap to avoid an extra shuffle."""
    bitmask = call_function("shiftleft", lit(1).cast("bigint"), value.cast("int"))
    return coalesce(bit_count(bit_or(bitmask)), lit(0)).cast("bigint")
