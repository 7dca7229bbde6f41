"""String cleaning for data from the listing site and its exports."""

from deedmill.functions.sql import comma_separated, literal

# All characters that str.strip() removes. By default, Spark's trim removes only ASCII spaces.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# Invisible left-to-right and right-to-left marks, which do not count as whitespace.
DIRECTION_MARKS = "\N{LEFT-TO-RIGHT MARK}\N{RIGHT-TO-LEFT MARK}"

# Strings that DataFrame CSV readers treat as missing values.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def clean_text(text: str) -> str:
    """Remove direction marks, then strip leading and trailing whitespace."""
    for mark in DIRECTION_MARKS:
        text = f"replace({text}, {literal(mark)}, '')"
    return strip(text)


def null_as_empty(text: str) -> str:
    """Replace null with an empty string."""
    return f"coalesce({text}, '')"


def empty_as_null(text: str) -> str:
    """Replace an empty string with null."""
    return f"nullif({text}, '')"


def missing_as_null(text: str) -> str:
    """Replace empty strings and exact matches of ``MISSING_TOKENS`` with null."""
    return f"CASE WHEN {text} NOT IN ('', {comma_separated(map(literal, MISSING_TOKENS))}) THEN {text} END"


def cell(cells: str, index: int | str) -> str:
    """Return the stripped cell at zero-based ``index``, or an empty string if null or missing."""
    return null_as_empty(strip(f"get({cells}, {index})"))
