"""Deal record fields, key columns and input table schemas."""

# Deal record fields, in order, mapped to the Hebrew headers used in files.
FIELD_HEADERS = {
    "address": "כתובת",
    "area_sqm": 'מ"ר',
    "deal_date": "תאריך עסקה",
    "price": "מחיר",
    "parcel": "גוש/חלקה/תת-חלקה",
    "property_type": "סוג נכס",
    "rooms": "חדרים",
    "floor": "קומה",
    "year_built": "שנת בנייה",
    "price_per_sqm": 'מחיר למ"ר',
    "building_floors": "קומות במבנה",
}
NEIGHBORHOOD_HEADER = "שכונה"

FIELDS = tuple(FIELD_HEADERS)
KEY_FIELDS = ("address", "deal_date", "price", "parcel")
NON_KEY_FIELDS = tuple(field for field in FIELDS if field not in KEY_FIELDS)

VISIT_KEY = ("run_id", "neighborhood")
PAGE_KEY = (*VISIT_KEY, "page_num")
ROW_KEY = (*PAGE_KEY, "row_idx")
POSITION_KEY = (*ROW_KEY, "tx_idx")
COLLECTION_ORDER = ("run_id", "page_num", "row_idx", "tx_idx")

# Deduplication key for deals. The hash comes first because sorts compare a prefix of their
# first column, and neighborhood names share long prefixes.
DEAL_KEY = ("key_hash", "neighborhood")

# The listing site's page size and maximum number of pages per search.
ROWS_PER_PAGE = 10
MAX_PAGES = 100

FIELDS_DDL = ", ".join(f"{field} string" for field in FIELDS)
PAGE_DDL = "run_id bigint, neighborhood string, page_num int"
RECORD_DDL = f"{PAGE_DDL}, row_idx int, tx_idx int, {FIELDS_DDL}"

TABLE_SCHEMAS = {
    "neighborhoods": "neighborhood string, site_id string, city string",
    "page_captures": (
        f"{PAGE_DDL}, url string, search_text string, html string, loaded boolean,"
        " next_enabled boolean, captured_at timestamp_ntz"
    ),
    "listing_rows": (
        f"{PAGE_DDL}, row_idx int, cells array<string>, has_arrow boolean,"
        " detail_cells array<string>, error string, captured_at timestamp_ntz"
    ),
    "deal_records": f"{RECORD_DDL}, captured_at timestamp_ntz",
    "stored_deals": f"{FIELDS_DDL}, neighborhood string",
    "checkpoint_files": "file_name string, content string, modified_at timestamp_ntz",
    "csv_files": "file_path string, content string, modified_at timestamp_ntz",
}
