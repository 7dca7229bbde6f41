"""Build and parse file names that encode a city, neighborhood, timestamp or counter."""

from deedmill.functions.sql import literal

TIMESTAMP_FORMAT = "yyyyMMdd_HHmmss"

_CHECKPOINT_NAME = r"(?s)^checkpoint_(.+)_([0-9]{8}_[0-9]{6})_([0-9]{1,18})\.json\z"
_CHECKPOINT_PARTS = ("neighborhood", "stamp", "counter")
_EXPORT_PATH = r"^([^/]+)/([^/]+)\.csv\z"
_EXPORT_PARTS = ("city", "neighborhood")
_FLAT_EXPORT_PATH = r"^[^/]+\.csv\z"
_PART_FILE_NAME = r"(?s)^_?(.+?)(?:\.(?:v|part)[0-9]+)?\z"


def format_checkpoint_name(neighborhood: str, timestamp: str, counter: str) -> str:
    """Build the file name ``checkpoint_NEIGHBORHOOD_TIMESTAMP_COUNTER.json``."""
    return f"concat('checkpoint_', {neighborhood}, '_', {timestamp}, '_', {counter}, '.json')"


def is_checkpoint_name(name: str) -> str:
    """Check whether the full name matches the format produced by ``format_checkpoint_name``."""
    return f"{name} RLIKE {literal(_CHECKPOINT_NAME)}"


def extract_checkpoint_name_part(name: str, part: str) -> str:
    """Extract the ``neighborhood``, ``stamp`` or ``counter`` of a checkpoint name as a string.

    The full name is matched, so files of neighborhood ``A_B`` are never attributed to ``A``.
    """
    group = _CHECKPOINT_PARTS.index(part) + 1
    return f"regexp_extract({name}, {literal(_CHECKPOINT_NAME)}, {group})"


def next_timestamp(previous: str, now: str = "localtimestamp()") -> str:
    """Return the later of ``now`` and ``previous`` plus one second, in ``TIMESTAMP_FORMAT``.

    A restart resumes from the name that sorts last, so a new checkpoint must sort after its
    predecessor even within the same second or under clock skew. If ``previous`` is not a valid
    timestamp, it is incremented as an integer, capped at the largest 14-digit value.
    """
    previous_ts = f"try_to_timestamp(concat({previous}, 'Z'), '{TIMESTAMP_FORMAT}X')"
    min_ts = f"timestampadd(SECOND, unix_seconds({previous_ts}) + 1, TIMESTAMP_NTZ '1970-01-01')"
    next_value = (
        f"least(bigint(replace(coalesce({previous}, '0'), '_')) + 1, {10**14 - 1})"
    )
    fallback = (
        f"format_string('%08d_%06d', {next_value} DIV 1000000, {next_value} % 1000000)"
    )
    return f"greatest(date_format(greatest({now}, {min_ts}), '{TIMESTAMP_FORMAT}'), {fallback})"


def increment_counter(previous: str) -> str:
    """Return the next counter, starting at 1 and capped at the maximum a file name allows."""
    return f"least(coalesce({previous}, 0) + 1, {10**18 - 1})"


def is_export_path(path: str) -> str:
    """Check whether the path is ``CITY/NAME.csv`` (no subdirectory, lowercase extension)."""
    return f"{path} RLIKE {literal(_EXPORT_PATH)}"


def is_flat_export_path(path: str) -> str:
    """Check whether the path is a bare ``NAME.csv``, as in a collection job's output directory."""
    return f"{path} RLIKE {literal(_FLAT_EXPORT_PATH)}"


def extract_base_neighborhood(name: str) -> str:
    """Extract the neighborhood from a copy or part name: ``_NAME``, ``NAME.v2``, ``NAME.part3``."""
    return f"regexp_extract({name}, {literal(_PART_FILE_NAME)}, 1)"


def extract_export_path_part(path: str, part: str) -> str:
    """Extract the city or neighborhood from ``CITY/NEIGHBORHOOD.csv``."""
    return f"regexp_extract({path}, {literal(_EXPORT_PATH)}, {_EXPORT_PARTS.index(part) + 1})"


def escape_slashes(name: str) -> str:
    """Encode a name as one path segment, escaping only slashes and existing slash escapes."""
    return f"replace(regexp_replace({name}, '%(?=(25)*2F)', '%25'), '/', '%2F')"


def unescape_slashes(segment: str) -> str:
    """Decode a path segment produced by ``escape_slashes``."""
    return f"regexp_replace(replace({segment}, '%2F', '/'), '%25(?=(25)*2F)', '%')"
