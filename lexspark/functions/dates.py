"""ISO 8601 date handling for entry attributes.

Entry dates are kept as the text written in the file. Where an instant is
needed it is parsed here, independent of the session time zone: a date-only
value is midnight UTC, an explicit offset is honoured, and a value without an
offset is taken as UTC. Anything else is NULL (unparsable).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"^\d{4}-?\d{2}-?\d{2}"
_DATE_ONLY = r"^(\d{4}-\d{2}-\d{2}|\d{8})$"
_DATE_TIME = (
    r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}(:\d{2}(:\d{2}([.,]\d{1,9})?)?)?|\d{8}T\d{2}(\d{2}(\d{2}([.,]\d{1,9})?)?)?)"
    r"(Z|[+-]\d{2}(:?\d{2})?)?$"
)
# The form that nearly every export writes.
_USUAL = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$"


def has_time_part(c: Column) -> Column:
    """True when the value carries a time of day."""
    return c.rlike(_DATE + "[T ]")


def is_date_only(c: Column) -> Column:
    return c.rlike(_DATE_ONLY)


def iso_instant(c: Column | str) -> Column:
    """Parse ISO 8601 text, extended or basic, into a timestamp; NULL when it is not ISO 8601."""
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    # Bring every accepted shape to yyyy-MM-ddTHH:mm:ss[.fraction]+hh:mm, one part at a time.
    steps = [
        (r"^(\d{4})(\d{2})(\d{2})", "$1-$2-$3"),
        (r"^(.{10}) ", "$1T"),
        (r"^(.{10})$", "$1T00"),
        (r"T(\d{2})(\d{2})", "T$1:$2"),
        (r"T(\d{2}:\d{2})(\d{2})", "T$1:$2"),
        (r"T(\d{2})(?!:|\d)", "T$1:00"),
        (r"T(\d{2}:\d{2})(?!:|\d)", "T$1:00"),
        (r",", "."),
        (r"(T[^Z+-]*)Z?$", "$1+00:00"),
        (r"(T.*[+-]\d{2})$", "$1:00"),
        (r"(T.*[+-]\d{2})(\d{2})$", "$1:$2"),
    ]
    t = s
    for pattern, replacement in steps:
        t = F.regexp_replace(t, pattern, replacement)
    ok = s.rlike(_DATE_ONLY) | s.rlike(_DATE_TIME)
    parsed = F.try_to_timestamp(F.when(ok, t), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    return F.when(s.rlike(_USUAL), s.try_cast("timestamp")).otherwise(parsed)
