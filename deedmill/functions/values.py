"""Parse dates, numbers and names from the site's text. Malformed values become null."""

from deedmill.functions.sql import literal
from deedmill.functions.text import (
    DIRECTION_MARKS,
    WHITE_SPACE,
    empty_as_null,
    clean_text,
)

GROUND_FLOOR = "קרקע"

_NUMBER_DECORATION = f",₪{WHITE_SPACE}{DIRECTION_MARKS}"
_WHOLE_NUMBER = r"^([0-9]{1,12})(?:\.0)?\z"
_DECIMAL_NUMBER = r"^([0-9]{1,12}(?:\.[0-9]+)?)\z"
_DATE_OR_ANYTHING = r"(?s)^(?:([0-9]{2})/([0-9]{2})/((?:19|20)[0-9]{2})\z|.*)"
_FLOOR = rf"^(-?[0-9]{{1,3}}|{GROUND_FLOOR})\z"
_PARCEL = r"^(?!0+-)([0-9]{1,9}-[0-9]{1,9}-[0-9]{1,9})\z"
_BEFORE_ADDRESS_NOTE = r"^([^,\n(]*)"
_HOUSE_NUMBER = r" [0-9]+[א-ת]?\z"

PARCEL_PARTS = ("block", "lot", "unit")


def _extract_or_null(text: str, pattern: str) -> str:
    """Extract the first capture group, or return null (not an empty string) if nothing matches."""
    return f"get(regexp_extract_all({text}, {literal(pattern)}, 1), 0)"


def _parse_positive_number(text: str, pattern: str, sql_type: str) -> str:
    digits = f"translate({text}, {literal(_NUMBER_DECORATION)}, '')"
    return f"nullif(CAST({_extract_or_null(digits, pattern)} AS {sql_type}), 0)"


def plain_text(text: str) -> str:
    """Return the cleaned text, or null if it is empty."""
    return empty_as_null(clean_text(text))


def whole_number(text: str) -> str:
    """Parse an integer like ``1,250,000 ₪`` or ``3.0``. Zero means unknown and becomes null."""
    return _parse_positive_number(text, _WHOLE_NUMBER, "bigint")


def decimal_number(text: str) -> str:
    """Parse a double like ``84.5`` or ``1,020``. Zero means unknown and becomes null."""
    return _parse_positive_number(text, _DECIMAL_NUMBER, "double")


def calendar_date(text: str) -> str:
    """Parse a valid date from 1900 to 2099 in strict dd/MM/yyyy format."""
    iso_date = (
        f"regexp_replace({clean_text(text)}, {literal(_DATE_OR_ANYTHING)}, '$3-$2-$1')"
    )
    return f"try_cast(nullif({iso_date}, '--') AS date)"


def floor_number(text: str) -> str:
    """Parse a single floor number: negative below ground, 0 for the ground floor."""
    return f"CAST(replace({_extract_or_null(clean_text(text), _FLOOR)}, {literal(GROUND_FLOOR)}, '0') AS int)"


def parcel_part(text: str, part: str) -> str:
    """Extract one part of ``block-lot-unit``. Block 0 is the site's placeholder and yields null."""
    parcel = _extract_or_null(clean_text(text), _PARCEL)
    return f"CAST(split_part({parcel}, '-', {PARCEL_PARTS.index(part) + 1}) AS bigint)"


def extract_street_name(address: str) -> str:
    """Extract the street name by removing notes and the trailing house number from an address."""
    base_address = _extract_or_null(address, _BEFORE_ADDRESS_NOTE)
    normalized = (
        f"trim(regexp_replace({base_address}, {literal(f'[{WHITE_SPACE}]+')}, ' '))"
    )
    return empty_as_null(f"regexp_replace({normalized}, {literal(_HOUSE_NUMBER)}, '')")
