"""Text folding and the rule tables that map free text to fixed codes.

Every rule table is matched on ``upper(trim(value))``; the first rule whose
prefix the folded value starts with wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(value: Column) -> Column:
    """Trim spaces (U+0020 only) and upper-case."""
    return F.upper(F.trim(value))


# Customer segment: (prefix, segment); exactly 'STD.' also means STANDARD.
SEGMENT_RULES: tuple[tuple[str, str], ...] = (
    ("VIP", "VIP"),
    ("PLATINUM", "PLATINUM"),
    ("GOLD", "GOLD"),
    ("NEW", "NEW"),
    ("STANDARD", "STANDARD"),
    ("SILVER", "SILVER"),
    ("BRONZE", "BRONZE"),
)

# Order status: (prefix, status); unmatched statuses become NULL.
ORDER_STATUS_RULES: tuple[tuple[str, str], ...] = (
    ("CANCEL", "CANCELLED"),
    ("DELIVERED", "DELIVERED"),
    ("PENDING", "PENDING"),
    ("RETURNED", "RETURNED"),
    ("SHIPPED", "SHIPPED"),
    ("PARTIALLY SHIPPED", "PARTIALLY SHIPPED"),
    ("PROCESSING", "PROCESSING"),
)

# Shipping method: (prefix, method); exactly 'STD.' also means STANDARD.
SHIPPING_METHOD_RULES: tuple[tuple[str, str], ...] = (
    ("STANDARD", "STANDARD"),
    ("INTERSTATE BUS", "INTERSTATE BUS"),
    ("EXPRESS", "EXPRESS"),
    ("LOCAL PICKUP (PH ONLY)", "LOCAL PICKUP (PH ONLY)"),
)

# Payment method: (prefix, method); unmatched methods become UNKNOWN.
PAYMENT_METHOD_RULES: tuple[tuple[str, str], ...] = (
    ("CREDIT", "CREDIT CARD"),
    ("CASH", "CASH ON DELIVERY (PH ONLY)"),
    ("BANK", "BANK TRANSFER"),
    ("CARD", "CARD(PAYSTACK/FLUTTERWAVE)"),
    ("USSD", "USSD"),
    ("PAYPAL", "PAYPAL"),
)

# Payment status: (prefix, status); unmatched statuses become UNKNOWN.
PAYMENT_STATUS_RULES: tuple[tuple[str, str], ...] = (
    ("AUTHORIZED", "AUTHORIZED"),
    ("PAID", "PAID"),
    ("FAILED", "FAILED"),
    ("REFUNDED", "REFUNDED"),
    ("PENDING", "PENDING PAYMENT"),
)

STANDARD_ABBREVIATION = "STD."


def map_by_prefix(
    folded: Column,
    rules: Sequence[tuple[str, str]],
    otherwise: Column,
    exact: dict[str, str] | None = None,
) -> Column:
    """First rule whose prefix ``folded`` starts with; ``exact`` maps whole values.

    Exact matches are tried together with the rule giving the same output, so
    the first-match order of the rule table is kept.
    """
    exact = exact or {}
    result = otherwise
    for prefix, output in reversed(rules):
        cond = folded.startswith(prefix)
        for whole, target in exact.items():
            if target == output:
                cond = cond | (folded == whole)
        result = F.when(cond, F.lit(output)).otherwise(result)
    return result


def customer_segment(raw: Column) -> Column:
    s = fold(raw)
    return map_by_prefix(
        s,
        SEGMENT_RULES,
        otherwise=F.when(raw.isNull(), F.lit("UNCLASSIFIED")).otherwise(s),
        exact={STANDARD_ABBREVIATION: "STANDARD"},
    )


def order_status(raw: Column) -> Column:
    return map_by_prefix(fold(raw), ORDER_STATUS_RULES, otherwise=F.lit(None).cast("string"))


def shipping_method(raw: Column) -> Column:
    s = fold(raw)
    return map_by_prefix(s, SHIPPING_METHOD_RULES, otherwise=s, exact={STANDARD_ABBREVIATION: "STANDARD"})


def payment_method(raw: Column) -> Column:
    return map_by_prefix(fold(raw), PAYMENT_METHOD_RULES, otherwise=F.lit("UNKNOWN"))


def payment_status(raw: Column) -> Column:
    return map_by_prefix(fold(raw), PAYMENT_STATUS_RULES, otherwise=F.lit("UNKNOWN"))


def blank_to_null(value: Column) -> Column:
    """``''`` becomes NULL; other text is kept."""
    return F.when(value != "", value)


# Product categories merged by the typed repairs: lower-case spelling -> name.
CATEGORY_CASE_MERGES: dict[str, str] = {
    "local crafts": "Local Crafts",
    "health & beauty": "Health & Beauty",
}
# Category renamed by the typed repairs, matched exactly.
CATEGORY_RENAMES: dict[str, str] = {"Automotive Parts (old)": "Automotive Parts"}


def standard_category(trimmed: Column) -> Column:
    """Merge case variants and renamed categories of a trimmed category."""
    result = trimmed
    for old, new in CATEGORY_RENAMES.items():
        result = F.when(trimmed == old, F.lit(new)).otherwise(result)
    for lower, name in CATEGORY_CASE_MERGES.items():
        result = F.when(F.lower(trimmed) == lower, F.lit(name)).otherwise(result)
    return result
