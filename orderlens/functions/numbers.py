"""Exact number parsing, rounding and rates as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parsed money and stock keep eight decimal places.
EXACT = "decimal(24,8)"
_BEYOND = r"^([+-]?[0-9]*\.[0-9]{8})[0-9]+\z"


def exact_decimal(text: Column, kind: str = EXACT) -> Column:
    """Numeric text as a decimal, NULL if it isn't a number.

    Places beyond the eighth are cut, not rounded: rounding half up to fewer places later looks at one place more than it keeps, so it comes out right.
    """
    return F.regexp_replace(F.trim(text), _BEYOND, "$1").try_cast(kind)


def _product_digits(quantity: Column, text: Column) -> Column:
    """Quantity times a plain decimal text of any length, as text: long multiplication from the last digit on."""
    digits = F.split(F.reverse(F.regexp_replace(text, "[^0-9]", "")), "")
    places = F.length(F.substring_index(text, ".", -1))
    times = F.abs(quantity.cast("long"))

    def step(state: Column, digit: Column) -> Column:
        value = state["carry"] + digit.cast("long") * times
        return F.struct(F.floor(value / 10).alias("carry"), F.concat((value % 10).cast("string"), state["done"]).alias("done"))

    whole = F.aggregate(digits, F.struct(F.lit(0).cast("long").alias("carry"), F.lit("").alias("done")), step, lambda s: F.concat(s["carry"].cast("string"), s["done"]))
    sign = F.when((quantity < 0) != text.startswith("-"), "-").otherwise("")
    return F.transform(F.array(whole), lambda w: F.concat(sign, F.left(w, F.length(w) - places), F.lit("."), F.right(w, places)))[0]


def _plain(text: Column) -> Column:
    """A decimal text without zeros that say nothing, so that equal numbers are equal texts."""
    short = F.regexp_replace(F.regexp_replace(F.trim(text), r"(\.[0-9]*?)0*\z", "$1"), r"\.\z", "")
    return F.regexp_replace(F.regexp_replace(short, r"^([+-]?)0+(?=[0-9])", "$1"), r"^\+|^-(?=0?\z)", "")


def times_price(quantity: Column, price: Column) -> Column:
    """Quantity times price text, exact to the eighth place whatever the length of the price."""
    text = F.trim(price)
    return F.when(text.rlike(_BEYOND), exact_decimal(_product_digits(quantity, text), "decimal(35,8)")).otherwise(quantity * exact_decimal(price))


def is_total(quantity: Column, price: Column, total: Column) -> Column:
    """Whether a total text is exactly quantity times price text, to the last place."""
    text = F.trim(price)
    long_ = text.rlike(_BEYOND) | F.trim(total).rlike(_BEYOND)
    price_text = F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))
    exactly = _plain(_product_digits(quantity, price_text)) == _plain(total)
    return F.when(long_, exactly).otherwise(quantity * exact_decimal(price) == exact_decimal(total))


def _fail_on(text: Column, parsed: Column, what: str, on_error: str) -> Column:
    if on_error == "null":
        return parsed
    if on_error != "raise":
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), text))))


def parse_decimal(text: Column | str, on_error: str = "raise", what: str = "number") -> Column:
    """Numeric text (spaces, sign, fraction and exponent allowed) as an exact decimal.

    NULL stays NULL.  Any other text that is not a number fails the job, or
    gives NULL with ``on_error='null'``.
    """
    text = F.col(text) if isinstance(text, str) else text
    return _fail_on(text, exact_decimal(text), what, on_error)


def parse_int(text: Column | str, on_error: str = "raise", what: str = "integer") -> Column:
    """Integer text, surrounding spaces allowed, as an int."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.trim(text).try_cast("int")
    return _fail_on(text, parsed, what, on_error)


def round_money(value: Column, places: int = 2, precision: int = 18) -> Column:
    """Round half up (away from zero) and store as ``decimal(precision, places)``."""
    return F.round(value, places).cast(f"decimal({precision},{places})")


def plain_decimal_text(text: Column) -> Column:
    """True when trimmed text is an optional sign, digits and an optional fraction."""
    return F.trim(text).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")


def pct(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` rounded half up to 2 places, as a double.

    Computed on decimals so that halves round up exactly; NULL when ``whole``
    is 0 or NULL.
    """
    num = part.cast("decimal(18,0)") * F.lit(100).cast("decimal(3,0)")
    return F.round(F.try_divide(num, whole.cast("decimal(18,0)")), 2).cast("double")


def exact_mean(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` for integer sums, rounded half up, as a double; NULL for no rows."""
    return F.round(F.try_divide(total.cast("decimal(18,0)"), count.cast("decimal(18,0)")), places).cast("double")


def population_stddev(count: Column, total: Column, squares: Column, places: int = 2) -> Column:
    """Population standard deviation from the count, sum and sum of squares of integers.

    ``(n * ss - s * s) / n**2`` is exact in integer arithmetic, so partial sums
    can be added across groups before the root is taken.
    """
    n = count.cast("decimal(38,0)")
    variance_num = n * squares.cast("decimal(38,0)") - total.cast("decimal(38,0)") * total.cast("decimal(38,0)")
    variance = F.try_divide(variance_num.cast("double"), (n * n).cast("double"))
    return F.round(F.sqrt(variance), places)


def pct_sql(part: str, whole: str) -> str:
    """DuckDB text for :func:`pct` on non-negative integers, exact in integer arithmetic."""
    return f"((20000 * ({part}) + ({whole})) // NULLIF(2 * ({whole}), 0) / 100.0)"


def mean_sql(total: str, count: str, places: int = 2) -> str:
    """DuckDB text for :func:`exact_mean`: integer mean rounded half away from zero."""
    scale = 10**places
    return (
        f"(sign({total}) * ((2 * {scale} * abs({total}) + ({count})) // NULLIF(2 * ({count}), 0)) / {float(scale)})"
    )
