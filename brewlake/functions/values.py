"""Scalar column functions over raw directory text.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  'NaN', 'Infinity' and '' are not numbers.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def trim_space(c) -> Column:
    """Strip leading and trailing white space (a character set, not a regex)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_numeric_text(c) -> Column:
    """True when the trimmed text is a decimal number; null stays null."""
    return trim_space(c).rlike(NUMERIC_TEXT)


def to_coordinate(c) -> Column:
    """Coordinate text to double: trimmed numeric text, else null."""
    t = trim_space(c)
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def coalesce_first(first, second) -> Column:
    """The first value unless it is null; '' does not fall back."""
    return F.coalesce(_col(first), _col(second))


def merge_address_lines(line_2, line_3) -> Column:
    """Join two optional address complements with one space.

    The space is there even when only one part is: ('x', null) gives 'x ' and
    (null, 'y') gives ' y'.  Without any part there is no address: null.
    """
    parts = [_col(line_2), _col(line_3)]
    return F.when(F.coalesce(*parts).isNotNull(), F.array_join(F.array(*parts), " ", null_replacement=""))


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only; other characters are kept."""
    return F.translate(_col(c), _UPPER, _LOWER)


def postal_shape(c) -> Column:
    """Postal code pattern: each digit 0-9 becomes '9', each ASCII letter 'A'."""
    x = F.regexp_replace(_col(c), "[0-9]", "9")
    return F.regexp_replace(x, "[A-Za-z]", "A")


def phone_key(c) -> Column:
    """The decimal digits of a phone number, when there are at least ten."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(F.length(digits) >= 10, digits)


def web_key(c) -> Column:
    """A website reduced to host and path for matching.

    Lower-cased (ASCII), trimmed, without the scheme, a leading 'www.' and
    trailing slashes; null when nothing is left.
    """
    x = trim_space(ascii_lower(c))
    x = F.regexp_replace(x, "^https?://", "")
    x = F.regexp_replace(x, r"^www\.", "")
    x = F.regexp_replace(x, "/+$", "")
    return F.when(x != "", x)


# What the JSON parser would let pass by default although the format forbids it.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_array_size(c) -> Column:
    """Elements of a text that is one whole, strictly valid JSON array, else null.

    An object may repeat a key, as the format allows.  The parsers stop at the
    end of the first value and ignore what follows.  So the text is put in
    brackets, alone and before another element: only when it is exactly one
    value, with nothing after it, do these arrays have one and two elements.
    """
    text = _col(c)
    alone, followed = (F.concat(F.lit("["), text, F.lit(end)) for end in ("]", ",0]"))
    whole = (F.json_array_length(alone) == 1) & (F.size(F.from_json(followed, "array<string>", STRICT_JSON)) == 2)
    return F.when(whole, F.json_array_length(text))


def blank_to_null(c) -> Column:
    """'' becomes null, as it does when a value is stored as a folder name."""
    x = _col(c)
    return F.when(x != "", x)
