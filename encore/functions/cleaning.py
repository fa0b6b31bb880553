"""The warehouse load rules as column expressions.

Order of the rules for a string column: a value that is empty or only white
space becomes null; any other value keeps its spaces and is cut to the
column width in UTF-8 bytes without splitting a character.  Numbers with a
fraction are cut toward zero.  Epoch milliseconds become a UTC wall-clock
``timestamp_ntz``.  A value that cannot be converted, or a null in a required
column, raises an error so that the whole write fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that makes a value blank: space, tab, newline, carriage return,
# form feed and vertical tab.
BLANK_PATTERN = r"^[ \t\n\r\f\x0B]*\z"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for a string that is empty or only white space (null stays null)."""
    return col_(c).rlike(BLANK_PATTERN)


def blank_to_null(c: Column | str) -> Column:
    """Empty and white-space-only strings become null; others are kept as they are."""
    c = col_(c)
    return F.when(~is_blank(c), c)


def _is_continuation(raw: Column, pos: int) -> Column:
    """True when byte ``pos`` (1-based) of a binary value is a UTF-8 continuation byte."""
    b = F.substring(raw, pos, 1)
    return (b >= F.lit(bytearray(b"\x80"))) & (b <= F.lit(bytearray(b"\xbf")))


def truncate_utf8(c: Column | str, width: int) -> Column:
    """Cut a string to at most ``width`` UTF-8 bytes without splitting a character.

    If the byte after the cut continues a character, the cut moves back to
    that character's first byte: at most three bytes, found by looking at
    the continuation bytes just before the cut.
    """
    c = col_(c)
    raw = c.cast("binary")
    cut = F.when(~_is_continuation(raw, width + 1), F.lit(width))
    for back in range(0, 3):
        if width - back < 1:
            break
        cut = cut.when(~_is_continuation(raw, width - back), F.lit(width - back - 1))
    cut = cut.otherwise(F.lit(max(width - 4, 0)))
    return F.when(F.octet_length(c) <= width, c).otherwise(F.substring(raw, 1, cut).cast("string"))


def clean_string(c: Column | str, width: int | None) -> Column:
    """The full string rule: blank to null, then cut to ``width`` bytes."""
    c = blank_to_null(c)
    return truncate_utf8(c, width) if width else c


def was_truncated(c: Column | str, width: int | None) -> Column:
    """True when a non-blank value is longer than ``width`` bytes."""
    c = col_(c)
    if not width:
        return F.lit(False)
    return F.coalesce(~is_blank(c) & (F.octet_length(c) > width), F.lit(False))


def toward_zero_long(c: Column | str) -> Column:
    """A number cut toward zero to a whole ``bigint`` (152.9 gives 152, -73.9 gives -73)."""
    return col_(c).cast("bigint")


def toward_zero_decimal(c: Column | str, precision: int = 18, scale: int = 0) -> Column:
    """A number cut toward zero to ``decimal(precision, scale)``.

    Floor for positive values and ceiling for negative ones, at ``scale``
    digits, so the cast afterwards never rounds.
    """
    c = col_(c)
    target = f"decimal({precision},{scale})"
    if scale == 0:
        return c.cast("bigint").cast(target)
    cut = F.when(c >= 0, F.floor(c, scale)).otherwise(F.ceil(c, scale))
    return cut.cast(target)


def epoch_millis_to_utc(c: Column | str) -> Column:
    """Epoch milliseconds to the UTC wall-clock time as ``timestamp_ntz``.

    Computed by adding milliseconds to the NTZ epoch, so the session time
    zone plays no part.
    """
    return F.timestamp_add("MILLISECOND", col_(c), F.expr(_NTZ_EPOCH))


def strict_int(c: Column | str, what: str) -> Column:
    """Read text or a number as ``int``; anything else raises and fails the job.

    Nulls stay null.  Text must be an integer written in digits; a fraction,
    other text or a value outside the ``int`` range is an error.
    """
    c = col_(c)
    as_text = c.cast("string")
    value = as_text.try_cast("bigint")
    ok = as_text.rlike(INTEGER_TEXT) & value.between(INT_MIN, INT_MAX)
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(ok, value.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what}: not an int: "), as_text)).cast("int"))
    )


def ranged_int(c: Column | str, what: str) -> Column:
    """A whole number kept as it is, as ``int``; outside the ``int`` range it raises."""
    c = col_(c)
    return (
        F.when(c.isNull() | c.between(INT_MIN, INT_MAX), c.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what}: outside int range: "), c.cast("string"))).cast("int"))
    )


def require_not_null(c: Column | str, what: str) -> Column:
    """Pass a value through, raising an error for a null so the write fails."""
    c = col_(c)
    return F.when(c.isNull(), F.raise_error(F.lit(f"{what} must not be null"))).otherwise(c)
