"""Phone number rules for customers and suppliers.

Both work on ``d``, the phone with every non-digit removed; positions are
1-based and inclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def phone_digits(phone: Column) -> Column:
    return F.regexp_replace(phone, r"[^0-9]", "")


def customer_phone(d: Column) -> Column:
    """NULL under 10 digits; '+1' + d[1..10] after a leading 1; '+1' + d[4..13] after 001; else d[1..10]."""
    n = F.length(d)
    return (
        F.when(n < 10, F.lit(None).cast("string"))
        .when(d.startswith("1"), F.concat(F.lit("+1"), F.substring(d, 1, 10)))
        .when(d.startswith("001"), F.concat(F.lit("+1"), F.substring(d, 4, 10)))
        .otherwise(F.substring(d, 1, 10))
    )


def customer_phone_extension(d: Column) -> Column:
    """Digits after the number when there are over 10: d[14..] after 001, else d[11..]; else one space."""
    n = F.length(d)
    return (
        F.when((n > 10) & d.startswith("001"), d.substr(F.lit(14), n))
        .when(n > 10, d.substr(F.lit(11), n))
        .otherwise(F.lit(" "))
    )


def supplier_phone(d: Column) -> Column:
    """Over 10 digits: '+1 ' + d[2..11] after a leading 1, d[2..11] after a leading 0; else d[1..10]."""
    n = F.length(d)
    return (
        F.when((n > 10) & d.startswith("1"), F.concat(F.lit("+1 "), F.substring(d, 2, 10)))
        .when((n > 10) & d.startswith("0"), F.substring(d, 2, 10))
        .otherwise(F.substring(d, 1, 10))
    )
