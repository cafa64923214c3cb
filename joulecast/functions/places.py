"""Topic-safe slugs and short codes from free-text place names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Countries not listed here fall back to the first two characters of their name.
COUNTRY_CODES = {
    "Netherlands": "NL",
    "Italy": "IT",
    "Hungary": "HU",
    "Spain": "ES",
    "France": "FR",
    "Germany": "DE",
}

# Source type abbreviations used in node ids. Unknown types fall back to the IoT abbreviation.
TYPE_ABBREVIATIONS = {"IoT": "EDGE", "Network": "NET", "Cloud": "CLD", "Grid": "GRID"}

DEFAULT_REGION_CODE = "REGN"


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit([*mapping.values()])), key
    )


def slugify(name: Column) -> Column:
    """Convert a name to a slug of lowercase ASCII letters and digits separated by single dashes."""
    return F.btrim(F.regexp_replace(F.lower(name), "[^a-z0-9]+", "-"), F.lit("-"))


def country_code(country: Column) -> Column:
    """Look up a country's code, falling back to its first two characters in uppercase."""
    return F.coalesce(
        _map_lookup(COUNTRY_CODES, country), F.upper(F.substring(country, 1, 2))
    )


def region_code(region: Column) -> Column:
    """Return the first four ASCII alphanumeric characters of a region name in uppercase."""
    code = F.substring(F.regexp_replace(F.upper(region), "[^A-Z0-9]", ""), 1, 4)
    return F.when(code == "", DEFAULT_REGION_CODE).otherwise(code)


def type_abbreviation(source_type: Column) -> Column:
    """Return the source type abbreviation used in node ids."""
    return F.coalesce(
        _map_lookup(TYPE_ABBREVIATIONS, source_type), F.lit(TYPE_ABBREVIATIONS["IoT"])
    )
