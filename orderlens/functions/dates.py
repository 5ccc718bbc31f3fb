"""Date and timestamp parsing by shape, and delivery delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ntz(text: Column, fmt: str, on_error: str) -> Column:
    """Text in ``fmt`` as timestamp_ntz.

    With ``on_error='raise'`` one strict parse runs: an impossible date
    fails the job (or, with ANSI mode off, gives NULL, which the caller
    then rejects).  With ``'null'`` the lenient parse first decides
    validity and the exact parse runs only on valid text, so the
    wall-clock value never depends on the session time zone.
    """
    if on_error == "raise":
        return F.to_timestamp_ntz(text, F.lit(fmt))
    return F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt)))


def _fail_on(text: Column, parsed: Column, what: str, on_error: str) -> Column:
    """``parsed``, or a job failure where ``text`` is present but did not parse.

    ``coalesce`` evaluates the parse once; the failure branch runs only
    when it gave NULL.
    """
    if on_error == "null":
        return parsed
    if on_error != "raise":
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), text))))


def timestamp_by_shape(
    text: Column,
    shapes: Sequence[tuple[str, str]],
    null_marker: str | None = None,
    on_error: str = "raise",
    what: str = "timestamp",
) -> Column:
    """Parse text with the format of the first regex shape it matches.

    ``shapes`` is a list of ``(regex, datetime pattern)``.  Text containing
    ``null_marker`` gives NULL, as does NULL.  Text matching no shape, or a
    shape with an impossible date, fails the job (``on_error='raise'``) or
    gives NULL (``on_error='null'``).
    """
    parsed = F.lit(None).cast("timestamp_ntz")
    for regex, fmt in reversed(shapes):
        parsed = F.when(text.rlike(regex), _ntz(text, fmt, on_error)).otherwise(parsed)
    if null_marker is not None:
        marked = text.contains(null_marker)
        checked = _fail_on(F.when(~marked, text), parsed, what, on_error)
        return F.when(marked, F.lit(None).cast("timestamp_ntz")).otherwise(checked)
    return _fail_on(text, parsed, what, on_error)


def date_by_shape(
    text: Column,
    shapes: Sequence[tuple[str, str]],
    on_error: str = "raise",
    what: str = "date",
) -> Column:
    """Like :func:`timestamp_by_shape` for dates; ``''`` counts as missing."""
    parsed = F.lit(None).cast("date")
    for regex, fmt in reversed(shapes):
        parsed = F.when(text.rlike(regex), F.try_to_date(text, fmt)).otherwise(parsed)
    return _fail_on(F.when(text != "", text), parsed, what, on_error)


def month_first_date(text: Column, on_error: str = "raise", what: str = "date") -> Column:
    """``M/d/yyyy`` at the start of the text as a date; any time after it is ignored."""
    head = F.regexp_extract(text, r"^(\d{1,2}/\d{1,2}/\d{4})(\D|\z)", 1)
    parsed = F.try_to_date(F.when(head != "", head), "M/d/yyyy")
    return _fail_on(F.when(text != "", text), parsed, what, on_error)


def delay_days(expected: Column, actual: Column) -> Column:
    """Calendar days from the expected date to the day of the actual delivery."""
    return F.datediff(actual.cast("date"), expected.cast("date"))
