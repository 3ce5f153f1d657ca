"""Numeric validation and JVM-style number spelling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional '.' fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_SCI = r"^(-?)([0-9])\.?([0-9]*)e([+-][0-9]+)$"


def is_number(text: Column) -> Column:
    """True when the text is a plain decimal number (no comma decimals, no words, no blanks)."""
    return F.coalesce(F.regexp_like(text, F.lit(NUMBER_PATTERN)), F.lit(False))


def _shortest_scientific(x: Column, cast_to: str, max_digits: int) -> Column:
    """``d.ddde±xx`` with the fewest significant digits that reads back to exactly ``x``.

    Every precision is formatted (correctly rounded from the exact binary value) and the first
    spelling that parses back to ``x`` is kept. One higher-order expression keeps the generated
    code small when several numbers are rendered in one row.
    """
    formats = F.array(*[F.lit(f"%.{p}e") for p in range(max_digits)])
    spelled = F.transform(formats, lambda f: F.printf(f, x))
    return F.filter(spelled, lambda s: s.cast(cast_to) == x)[0]


def _java_layout(sci: Column) -> Column:
    """Lay out ``d.ddde±xx`` as the JVM's ``toString`` does.

    Decimal notation with at least one fraction digit for magnitudes in [1e-3, 1e7), otherwise
    ``d.dddE<exp>``; trailing zeros are dropped but one digit always follows the point.
    """
    sign = F.regexp_extract(sci, _SCI, 1)
    digits = F.concat(F.regexp_extract(sci, _SCI, 2), F.regexp_extract(sci, _SCI, 3))
    digits = F.regexp_replace(digits, "(?<=.)0+$", "")
    exp = F.regexp_extract(sci, _SCI, 4).cast("int")
    n = F.length(digits)
    one = F.lit(1)
    int_part = F.when(n > exp + 1, F.substr(digits, one, exp + 1)).otherwise(F.rpad(digits, exp + 1, "0"))
    frac_part = F.when(n > exp + 1, F.substr(digits, exp + 2, n)).otherwise(F.lit("0"))
    plain = F.when(exp >= 0, F.concat(int_part, F.lit("."), frac_part)).otherwise(
        F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    )
    mantissa_frac = F.when(n > 1, F.substr(digits, F.lit(2), n)).otherwise(F.lit("0"))
    scientific = F.concat(F.substr(digits, one, one), F.lit("."), mantissa_frac, F.lit("E"), exp.cast("string"))
    return F.concat(sign, F.when((exp >= -3) & (exp < 7), plain).otherwise(scientific))


def _significant_digits(text: Column) -> Column:
    """Number of significant digits in a JVM number spelling such as ``1.2345E7`` or ``0.00250``."""
    mantissa = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)", 1), r"\.", "")
    core = F.regexp_replace(F.regexp_replace(mantissa, "^0+", ""), "0+$", "")
    return F.greatest(F.length(core), F.lit(1))


def _java_text(x: Column, cast_to: str, max_digits: int, null_text: str) -> Column:
    """JVM ``toString`` layout with the shortest round-trip digits.

    The JVM's own spelling always reads back to ``x`` and is shortest in nearly every case. It is
    kept unless the correctly rounded spelling with one digit fewer also reads back (a known
    weakness of older JVMs), and only then are all precisions searched.
    """
    jvm = x.cast("string")
    k = _significant_digits(jvm)
    one_fewer = F.printf(F.concat(F.lit("%."), (k - 2).cast("string"), F.lit("e")), x)
    too_long = (k >= 2) & (one_fewer.cast(cast_to) == x)
    return (
        F.when(x.isNull(), F.lit(null_text))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(too_long, _java_layout(_shortest_scientific(x, cast_to, max_digits)))
        .otherwise(jvm)
    )


def java_double_text(x: Column, null_text: str = "null") -> Column:
    """64-bit spelling as the JVM prints a double: ``100.0``, ``250.5``, ``1.0E7``, ``Infinity``.

    The digits are the shortest that read back to the same double; NULL is spelt ``null_text``.
    """
    return _java_text(x.cast("double"), "double", 18, null_text)


def java_float_text(x: Column, null_text: str = "NaN") -> Column:
    """The value narrowed to a 32-bit float, spelt with the shortest digits that read back to it."""
    return _java_text(x.cast("float"), "float", 10, null_text)
