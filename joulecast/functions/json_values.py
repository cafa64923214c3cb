"""Column expressions for inspecting and serializing schemaless JSON.

Parsed values use the variant type, which distinguishes a missing key (SQL null) from an explicit
JSON null, and the string ``"0"`` from the number ``0``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from joulecast.functions.arrays import let
from joulecast.functions.numbers import finite

# Falsy JSON values. Like null and the empty string, they count as missing when used as a name.
_EMPTY_VALUES = ("0", "0.0", "-0.0", "false", "[]", "{}")
_NO_ESCAPE_PATTERN = r'\A[^"\\\x00-\x1f]*+\z'
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = rf'{_STRING_PATTERN}|[\[\]{{}},]|[^"\[\]{{}},]++'


def parse_json_object(value: Column) -> Column:
    """Return a JSON object as a map of variants, or null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def json_to_text(value: Column) -> Column:
    """Return the content of a JSON string, null for JSON null, or the serialized JSON otherwise."""
    return F.try_variant_get(value, "$", "string")


def parse_json_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", json_to_text(value))


def extract_integer_digits(value: Column) -> Column:
    """Return a JSON integer as a string, or null for any other value, including numeric strings."""
    return F.when(F.schema_of_variant(value) == "BIGINT", json_to_text(value))


def is_number(value: Column) -> Column:
    """Check whether a value is a JSON number. Numeric strings do not count."""
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def parse_json_number(value: Column) -> Column:
    """Return a finite JSON number as a double, or null for any other value."""
    return F.when(is_number(value), finite(F.try_variant_get(value, "$", "double")))


def truthy_text_or_null(value: Column) -> Column:
    """Return a value as a string, or null if it is falsy (null, zero, false or empty)."""
    text = json_to_text(value)
    is_string = F.schema_of_variant(value) == "STRING"
    return F.when(
        F.when(is_string, text != "").otherwise(~text.isin(*_EMPTY_VALUES)), text
    )


def quote_json_string(text: Column) -> Column:
    """Encode text as a JSON string, skipping ``to_json`` in the common case with no escapes."""
    quoted = F.concat(F.lit('"'), text, F.lit('"'))
    return F.when(text.rlike(_NO_ESCAPE_PATTERN), quoted).otherwise(
        F.to_json(text.cast("variant"))
    )


def member(name: Column | str, json_value: Column) -> Column:
    """Build a ``"name":value`` object member, or return null if ``json_value`` is SQL null."""
    return F.concat(quote_json_string(F.lit(name)), F.lit(":"), json_value)


def build_json_object(*members: Column) -> Column:
    """Build a JSON object from members or arrays of members, skipping nulls."""
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def extract_object_body(text: Column) -> Column:
    """Return the text between a JSON object's outer braces, or null if it has no members."""
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    return F.when(
        trimmed.contains('"'), trimmed.substr(F.lit(2), F.length(trimmed) - 2)
    )


def split_members(text: Column) -> Column:
    """Split a JSON object, or an array of objects, into the raw text of its top-level members.

    A parse and serialize round trip would turn 2.0 into 2 and truncate long decimals.
    """

    def scan_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        position = state["seen"] + 1
        commas = state["commas"]
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        updated_commas = F.when(
            (token == ",") & (depth == 0), F.array_append(commas, position)
        )
        return F.struct(
            (depth + depth_delta).alias("depth"),
            position.alias("seen"),
            updated_commas.otherwise(commas).alias("commas"),
        )

    def extract_members(tokens: Column) -> Column:
        def split_at_commas(commas: Column) -> Column:
            def join_member_tokens(end: Column, i: Column) -> Column:
                return F.array_join(
                    F.slice(tokens, commas[i] + 1, end - commas[i] - 1), ""
                )

            return F.transform(F.slice(commas, 2, F.size(commas)), join_member_tokens)

        zero = F.lit(0)
        initial = F.struct(
            zero.alias("depth"), zero.alias("seen"), F.array(zero).alias("commas")
        )
        return F.aggregate(
            tokens, initial, scan_token, lambda state: split_at_commas(state["commas"])
        )

    terminated_body = F.concat(extract_object_body(text), F.lit(","))
    return let(
        F.regexp_extract_all(terminated_body, F.lit(_TOKEN_PATTERN), 0), extract_members
    )


def _member_has_key(member_text: Column, name: Column | str) -> Column:
    return F.json_object_keys(build_json_object(member_text))[0] == name


def get_members_except(text: Column, name: str) -> Column:
    """Return the raw text of each JSON object member whose key is not ``name``."""
    return F.filter(
        split_members(text), lambda member_text: ~_member_has_key(member_text, name)
    )


def extract_raw_value(text: Column, name: Column | str) -> Column:
    """Return the raw JSON value for key ``name``, using the last one if the key is duplicated."""
    matches = F.filter(
        split_members(text), lambda member_text: _member_has_key(member_text, name)
    )
    last_match = F.btrim(F.try_element_at(matches, F.lit(-1)), F.lit(" \t\r\n"))
    return F.regexp_replace(last_match, rf"\A{_STRING_PATTERN}\s*:\s*", "")
