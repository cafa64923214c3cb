"""Column expressions for handling text lines, CSV fields, decimal numbers and invalid UTF-8."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from joulecast.functions.numbers import finite

# Matches one CSV field and its trailing comma. Possessive quantifiers avoid backtracking on long
# quoted fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'\A"(?:[^"]++|"")*+"\z'
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d{1,18}\z"
_REPLACEMENT_CHARACTER = "\ufffd"


def is_non_blank(line: Column) -> Column:
    """Check whether a line contains a non-whitespace character."""
    return line.rlike(r"\S")


def csv_cells(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields, converting empty fields to null.

    Spark's CSV reader needs the schema up front, so it cannot read files with different headers
    in one pass.
    """

    def unquote(field: Column) -> Column:
        content = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(_QUOTED_FIELD_PATTERN), content).otherwise(field)

    matches = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    fields = F.when(line.contains('"'), F.transform(matches, unquote)).otherwise(
        F.split(line, ",")
    )
    return F.transform(fields, lambda field: F.when(field != "", field))


def is_decimal(text: Column) -> Column:
    """Check whether the entire string is a number with an optional sign, fraction and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def is_integer(text: Column) -> Column:
    """Check whether a string is an integer of at most 18 digits, which always fits a ``bigint``."""
    return text.rlike(_INTEGER_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; return null if it has units, spaces or other text."""
    return F.when(is_decimal(text), finite(text.try_cast("double")))


def decimal_as_json(text: Column) -> Column:
    """Normalize a decimal such as ``+.5`` or ``007.`` to a JSON number without losing precision."""
    unpadded = F.regexp_replace(text, r"\A(?:\+|(-))?0*", "$1")
    with_integer_part = F.regexp_replace(unpadded, r"\A(?<sign>-?+)(?!\d)", "${sign}0")
    normalized = F.regexp_replace(with_integer_part, r"\.(?!\d)", ".0")
    return F.when(text.rlike(_JSON_NUMBER_PATTERN), text).otherwise(normalized)


def strip_invalid_utf8(text: Column) -> Column:
    """Remove invalid UTF-8 bytes from a string.

    Spark replaces invalid bytes with U+FFFD, so existing U+FFFD characters are escaped first and
    restored after the replacements are removed.
    """

    def replace_all(value: Column, *replacements: tuple[str, str]) -> Column:
        for old, new in replacements:
            value = F.replace(value, F.lit(old), F.lit(new))
        return value

    valid_text = F.make_valid_utf8(
        replace_all(text, ("%", "%p"), (_REPLACEMENT_CHARACTER, "%r"))
    )
    return replace_all(
        valid_text,
        (_REPLACEMENT_CHARACTER, ""),
        ("%r", _REPLACEMENT_CHARACTER),
        ("%p", "%"),
    )
