"""Lenient typing and address parsing for the raw feeds.

The feeds are dirty: prices arrive as text such as ``' 184.9 '``, ``'n/a'``
or ``'1,849'``; timestamps as unpadded ``d/M/yyyy H:m:s`` text, ISO text or
impossible dates; addresses as one free-text line.  Every function here
returns NULL for a value it cannot read rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fuel codes the feed documents.
FUEL_TYPES = ("U91", "P95", "P98", "E10", "E85", "DL", "PDL", "B20", "LPG", "EV")

# States and territories the feed covers.
STATE_CODES = ("NSW", "TAS", "ACT")

# ASCII white space: space, tab, line feed, form feed, carriage return.
# A no-break space is deliberately not white space.
WS = r"[ \t\n\f\r]"

# Suburb: text after the first comma (and any white space), up to white
# space, a state code, white space and a four-digit postcode at the end.
SUBURB_PATTERN = rf"(?s),{WS}*(.+?){WS}+(?:NSW|TAS|ACT){WS}+[0-9]{{4}}{WS}*\z"

# Postcode: the four digits that end the address.
POSTCODE_PATTERN = rf"([0-9]{{4}}){WS}*\z"

# A plain decimal literal: optional sign, digits, optional fraction and
# optional exponent.
DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A JSON number or a string holding a decimal number.
JSON_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Spark reads some text as JSON that isn't: single quotes, NaN and Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# d/M/yyyy H:m:s with one or two digits per field and a four-digit year.
DAY_FIRST_TIMESTAMP = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same white space as a set of characters, for trimming.
WS_CHARS = " \t\n\f\r"


def strip_space(c) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.trim(_col(c), F.lit(WS_CHARS))


def key_string(c) -> Column:
    """Normalise a station key to text, whether it arrives as a number or text."""
    return _col(c).cast("string")


def lenient_decimal(c, precision: int = 18, scale: int = 9) -> Column:
    """Price text to ``decimal(precision, scale)``, NULL when unreadable.

    Surrounding white space is removed; the rest must be a plain decimal
    literal.  Rounding is half away from zero, and values too large for
    the type become NULL.
    """
    text = strip_space(c)
    typed = text.try_cast(f"decimal({precision},{scale})")
    return F.when(text.rlike(DECIMAL_LITERAL), typed)


def lenient_timestamp(c) -> Column:
    """Day-first ``d/M/yyyy H:m:s`` text, read as UTC, NULL when invalid.

    The shape is checked first (one or two digits per field, a four-digit
    year); the strict datetime parser then rejects impossible values such
    as 31 September or hour 24.  An explicit ``+0000`` offset makes the
    result independent of the session time zone.
    """
    text = strip_space(c)
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("d/M/yyyy H:m:s Z"))
    return F.when(text.rlike(DAY_FIRST_TIMESTAMP), parsed)


def address_suburb(c) -> Column:
    """Suburb parsed from a one-line address, case kept; NULL on no match."""
    return F.nullif(F.regexp_extract(_col(c), SUBURB_PATTERN, 1), F.lit(""))


def address_postcode(c) -> Column:
    """The four-digit postcode ending an address; NULL on no match."""
    return F.nullif(F.regexp_extract(_col(c), POSTCODE_PATTERN, 1), F.lit(""))


def json_number(c, field: str) -> Column:
    """A numeric field of a JSON object held as text, as double.

    Accepts a JSON number or a string holding a decimal number; any other
    value, a missing key, malformed JSON or NULL gives NULL.
    """
    # In brackets, text after the object makes the whole malformed.
    parsed = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), f"array<struct<`{field}`: string>>",
                         STRICT_JSON)
    raw = F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)).getField(field))
    return F.when(raw.rlike(JSON_DECIMAL), raw.try_cast("double"))
