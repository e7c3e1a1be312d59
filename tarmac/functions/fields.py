"""Column expressions for splitting and normalising raw CSV fields.

All are Spark built-ins, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import DATE_FIELDS, TIME_FIELDS

# All characters that count as white space in Unicode.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
FULL_WIDTH_DIGITS = "０１２３４５６７８９"

# Whitespace-only text, including the empty string.
_BLANK = r"^\s*$"


def split_fields(value: Column | str) -> Column:
    """Split a line at every comma, keeping trailing empty fields.

    No field of a flight line holds a comma, so a plain split is exact.  An
    empty line yields one empty field.
    """
    return F.split(value, ",", -1)


def field(fields: Column, index: int) -> Column:
    """The field at 0-based ``index``, or NULL past the end of the line."""
    return F.get(fields, index)


def unwrap_quotes(text: Column) -> Column:
    """Remove one pair of double quotes that encloses the whole field."""
    return F.regexp_replace(text, r'(?s)^"(.*)"\z', "$1")


def strip_quotes(text: Column) -> Column:
    """Remove every double-quote character, wherever it stands."""
    return F.translate(text, '"', "")


def blank_to_null(text: Column) -> Column:
    """NULL for empty, whitespace-only or literal ``null`` text; else unchanged."""
    return F.when(~(text.rlike(_BLANK) | (text == F.lit("null"))), text)


def repair_field(raw: Column, name: str) -> Column:
    """A field's text in its usual spelling, by the kind of field ``name``.

    Quotes and outer white space go and full-width digits become plain ones; codes
    are put in upper case (a to z only), dates get ``-`` for ``/``, and times lose
    the colon of ``h:mm``.
    """
    text = F.btrim(F.translate(raw, FULL_WIDTH_DIGITS + '"', "0123456789"), F.lit(WHITE_SPACE))
    if name in ("carrier", "origin", "dest"):
        return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    if name in DATE_FIELDS:
        return F.translate(text, "/", "-")
    if name in TIME_FIELDS:
        return F.regexp_replace(text, r"^([0-9]{1,2}):([0-9]{2})\z", "$1$2")
    return text


def clean_field(raw: Column) -> Column:
    """The text of a field as the reports see it: unquoted, blanks as NULL."""
    return blank_to_null(strip_quotes(raw))


def is_header(first_field: Column) -> Column:
    """A header line names ``AirlineID`` in its first field.

    ``contains`` tolerates the surrounding quotes and a byte-order mark.
    """
    return F.coalesce(first_field.contains("AirlineID"), F.lit(False))
