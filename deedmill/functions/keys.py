"""The record key used to identify and deduplicate deals."""

from deedmill.functions.sql import comma_separated
from deedmill.functions.text import null_as_empty
from deedmill.schema import KEY_FIELDS


def record_key(record: str | None = None) -> str:
    """Return the hex MD5 of ``address-deal_date-price-parcel``, treating nulls as empty strings.

    Fields come from the struct ``record`` if given, otherwise from top-level columns. Values are
    not trimmed or escaped, because keys must match those stored in existing checkpoints.
    """
    fields = (f"{record}.{field}" if record else field for field in KEY_FIELDS)
    return f"md5(concat_ws('-', {comma_separated(map(null_as_empty, fields))}))"
