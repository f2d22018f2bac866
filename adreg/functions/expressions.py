"""Column expressions used across jobs. All are built-in Spark functions, so they
stay inside whole-stage code generation; none calls Python per row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical GUID: 32 lower-case hexadecimal digits grouped 8-4-4-4-12 and joined by hyphens.
GUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

# End date that marks an open-ended version in the register.
OPEN_END = dt.date(2079, 6, 6)


def as_of_date(value: str | dt.date | None = None) -> Column:
    """The snapshot date as a literal; `None` means today, resolved once per plan."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def valid_at(as_of: str | dt.date | Column, start: str = "startdate", end: str = "enddate") -> Column:
    """`start <= as_of <= end`, both ends inclusive, for use as a filter.

    A null bound gives null, which a filter drops, so such rows never match. Two
    versions that share a boundary day are both valid on that day. The predicate is
    two plain comparisons so that it reaches the Parquet scan as pushed filters.
    """
    day = as_of if isinstance(as_of, Column) else as_of_date(as_of)
    return (F.col(start) <= day) & (day <= F.col(end))


def squeeze_spaces(col: Column, passes: int = 4) -> Column:
    """Replace every two spaces by one, `passes` times over; nothing is trimmed.

    Each pass replaces non-overlapping pairs left to right, so four passes
    shrink a run of up to 16 spaces to one; longer runs keep more than one.
    """
    for _ in range(passes):
        col = F.replace(col, F.lit("  "), F.lit(" "))
    return col


def house_label(housenum: Column, housetype: Column, addtype1: Column, addnum1: Column,
                addtype2: Column, addnum2: Column) -> Column:
    """Printable house label: six parts joined by single spaces, nulls as empty, then squeezed.

    There are always five separators, so a label with empty trailing parts ends in spaces
    until squeezing leaves one.
    """
    parts = [housenum, housetype, addtype1, addnum1, addtype2, addnum2]
    joined = []
    for i, part in enumerate(parts):
        if i:
            joined.append(F.lit(" "))
        joined.append(F.coalesce(part, F.lit("")))
    return squeeze_spaces(F.concat(*joined))


def tidy_separators(col: Column) -> Column:
    """Turn every " ," in a joined list into ", "."""
    return F.replace(col, F.lit(" ,"), F.lit(", "))


def canonical_guid(col: Column) -> Column:
    """Canonical lower-case GUID, accepting upper-case digits and one pair of surrounding braces.

    Anything else, null included, gives null.
    """
    unbraced = F.when(col.startswith("{") & col.endswith("}") & (F.length(col) >= 2),
                      col.substr(F.lit(2), F.length(col) - 2)).otherwise(col)
    lowered = F.lower(unbraced)
    return F.when(lowered.rlike(GUID_PATTERN), lowered)


def is_canonical_guid(col: Column) -> Column:
    """True only for a value already in canonical form; null counts as not canonical."""
    return F.coalesce(col.rlike(GUID_PATTERN), F.lit(False))


def xml_unescape(col: Column) -> Column:
    """Decode the five XML entities and numeric character references.

    Values without '&' pass through untouched; the rest are decoded on the JVM by
    the commons-text routine that ships with Spark.
    """
    decoded = F.call_function("java_method", F.lit("org.apache.commons.text.StringEscapeUtils"),
                              F.lit("unescapeXml"), col)
    return F.when(col.contains("&"), decoded).otherwise(col)


def xml_escape(col: Column) -> Column:
    """Escape text for an XML attribute value in double quotes."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("\n", "&#10;"), ("\r", "&#13;"), ("\t", "&#9;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def address_part(typename: Column, name: Column) -> Column:
    """One object of an address line: type, one space, name; a null part is empty."""
    return F.concat(F.coalesce(typename, F.lit("")), F.lit(" "), F.coalesce(name, F.lit("")))


def comparable_text(col: Column) -> Column:
    """Text for comparing names and addresses: lower case, "ё" as "е", single spaces, none at either end."""
    text = F.replace(F.lower(col), F.lit("ё"), F.lit("е"))
    return F.trim(F.regexp_replace(text, " +", " "))
