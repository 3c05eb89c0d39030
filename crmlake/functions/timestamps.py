"""The single timestamp rule shared by every job that reads CRM time text.

CRM exports carry times in several spellings.  After outer spaces are trimmed, the
accepted forms are:

* ISO date ``yyyy-MM-dd`` (midnight) or date-time ``yyyy-MM-ddTHH:mm:ss`` with an
  optional fraction and an optional ``Z`` or ``+HH:mm`` / ``-HH:mm`` offset;
* ``dd/MM/yyyy`` optionally followed by a space and ``HH:mm:ss`` (day first);
* ``yyyyMMdd`` optionally followed by ``HHmmss``;
* 9 or 10 digit epoch seconds;
* RFC 1123, such as ``Tue, 05 Mar 2024 06:07:08 GMT``.

Offsets are converted to UTC, text without an offset is already UTC and fractions are
truncated to the second.  The result is a zone-less ``timestamp_ntz`` holding UTC.

Each form is recognised by a regular expression and then assembled from fixed-position
digits with ``try_make_timestamp_ntz``, so parsing never depends on the session time
zone and an impossible date such as 30 February is rejected rather than rolled over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
COMPACT = r"^[0-9]{8}([0-9]{6})?\z"
EPOCH_SECONDS = r"^[0-9]{9,10}\z"
RFC_1123 = r"^[A-Z][a-z]{2}, [0-9]{2} [A-Z][a-z]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT\z"

# English month abbreviations in calendar order, as written in RFC 1123 dates.
MONTH_ABBREVIATIONS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def parse_timestamp(raw: Column | str) -> Column:
    """Parse CRM time text to a UTC ``timestamp_ntz``; NULL when no form matches.

    Every form but epoch seconds is rearranged to ``yyyy-MM-dd HH:mm:ss``, so one cast does the
    parsing.  That keeps the generated code small enough for the JVM to compile it.
    """
    text = F.trim(F.col(raw) if isinstance(raw, str) else raw)

    def part(position: int, length: int) -> Column:
        return F.substring(text, position, length)

    def joined(year: Column, month: Column, day: Column, time: Column) -> Column:
        return F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), time)

    compact_time = F.when(F.length(text) == 14, F.concat_ws(":", part(9, 2), part(11, 2), part(13, 2))).otherwise("")
    month = F.floor((F.instr(F.lit(MONTH_ABBREVIATIONS), part(9, 3)) + 2) / 3).cast("string")
    plain = (
        F.when(text.rlike(ISO_DATE_TIME) | text.rlike(ISO_DATE), part(1, 19))
        .when(text.rlike(DAY_FIRST), joined(part(7, 4), part(4, 2), part(1, 2), part(12, 8)))
        .when(text.rlike(COMPACT), joined(part(1, 4), part(5, 2), part(7, 2), compact_time))
        .when(text.rlike(RFC_1123), joined(part(13, 4), month, part(6, 2), part(18, 8)))
    )
    # Of the accepted forms, only a date-time with an offset is this long and has a sign there.
    sign = part(-6, 1)
    seconds = F.when((F.length(text) > 19) & sign.isin("+", "-"), F.concat(sign, F.lit("1")).cast("int") * (
        part(-5, 2).try_cast("int") * 3600 + part(-2, 2).try_cast("int") * 60
    )).otherwise(0)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(text.rlike(EPOCH_SECONDS), F.timestamp_add("SECOND", text.cast("long"), epoch)).otherwise(
        F.timestamp_add("SECOND", -seconds, plain.try_cast("timestamp_ntz"))
    )


def strict_timestamp(raw: Column | str, what: str) -> Column:
    """``parse_timestamp`` that fails the job on text no accepted form matches.

    NULL input also fails: a time that is required must be present.
    """
    col = F.col(raw) if isinstance(raw, str) else raw
    parsed = parse_timestamp(col)
    message = F.concat(
        F.lit(f"unparseable timestamp in {what}: "), F.coalesce(col, F.lit("NULL"))
    )
    # coalesce evaluates the parse once and raises only when it gave NULL.
    return F.coalesce(parsed, F.raise_error(message).cast("timestamp_ntz"))
