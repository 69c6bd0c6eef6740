"""Strict parsing of text cells into typed values, with built-in expressions.

Each ``parse_*`` returns the typed value, or NULL when the cell is missing or
invalid; ``valid_*`` tells the two apart (a missing cell is not invalid).
Cells are first stripped of surrounding white space; an empty cell is
missing.

Accepted forms:
    id      optional '+' or '-', ASCII digits only (leading zeros allowed),
            within BIGINT
    date    YYYY-M-D with a one- or two-digit month and day naming a real
            date (year 1 or later), optionally followed by a space or 'T'
            and a time hh:mm:ss with an optional fraction, which is dropped
    amount  optional sign, ASCII digits, optionally '.' and one or two
            digits, within DECIMAL(18,2)
Everything else ('7.0', 'N/A', non-ASCII digits, '15/06/2019', '1,234.50',
'1e3', currency prefixes) is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
AMOUNT_TYPE = "decimal(18,2)"


# White-space characters removed from both ends of a cell: ASCII tab, line
# feed, vertical tab, form feed, carriage return, the four information
# separators, space, and the Unicode spaces and line/paragraph separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def stripped(cell: Column) -> Column:
    """The cell without surrounding white space; NULL when nothing is left.

    Most cells have nothing to strip: the full trim runs only when the first
    or the last character is white space.
    """
    ends = F.substring(cell, 1, 1).isin(*WHITE_SPACE) | F.substring(cell, -1, 1).isin(*WHITE_SPACE)
    s = F.when(ends, F.trim(cell, F.lit(WHITE_SPACE))).otherwise(cell)
    return F.when(s != "", s)


# The parsers below take an already stripped cell (see ``stripped``).


def parse_id(s: Column) -> Column:
    return F.when(s.rlike(ID_PATTERN), s.try_cast("bigint"))


def parse_date(s: Column) -> Column:
    # Once the shape is checked, Spark's own text-to-date cast reads it: it
    # takes one- or two-digit months and days, ignores a trailing time, and
    # yields NULL for a day that does not exist.
    return F.when(s.rlike(DATE_PATTERN) & (F.substring(s, 1, 4) != "0000"), s.try_cast("date"))


def parse_amount(s: Column) -> Column:
    return F.when(s.rlike(AMOUNT_PATTERN), s.try_cast(AMOUNT_TYPE))
