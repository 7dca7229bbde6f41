"""Helpers for the listing URLs and search queries used to request a neighborhood's deals."""

from deedmill.functions.sql import literal

LISTING_URL = "https://deals.example/?view=neighborhood&id={site_id}&page=deals"

_QUERY = r"^[^?#]*\?([^#]*)"
_ID_PARAMETER = r"(?:^|&)id(?:=([^&]*)|&|\z)"


def build_listing_url(site_id: str, template: str = LISTING_URL) -> str:
    """Build a neighborhood's listing URL, or return null if the id is null."""
    return f"replace({literal(template)}, '{{site_id}}', {site_id})"


def search_text(city: str, neighborhood: str) -> str:
    """Build the search query for a neighborhood."""
    return f"concat({city}, ' ', {neighborhood})"


def extract_requested_id(url: str) -> str:
    """Extract the URL's first ``id`` parameter without decoding it, or return null if absent.

    ``parse_url`` is not used because a single illegal character makes it reject the whole URL.
    """
    query = f"regexp_extract({url}, {literal(_QUERY)}, 1)"
    pattern = literal(_ID_PARAMETER)
    return f"CASE WHEN {query} RLIKE {pattern} THEN regexp_extract({query}, {pattern}, 1) END"
