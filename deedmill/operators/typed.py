"""Parse raw deal records into typed columns."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from deedmill.functions import values
from deedmill.functions.sql import pushdown_barrier

# Parser for each field. A parcel is valid if its block can be parsed.
FIELD_PARSERS = {
    "address": values.plain_text,
    "area_sqm": values.decimal_number,
    "deal_date": values.calendar_date,
    "price": values.whole_number,
    "parcel": partial(values.parcel_part, part="block"),
    "property_type": values.plain_text,
    "rooms": values.decimal_number,
    "floor": values.floor_number,
    "year_built": values.whole_number,
    "price_per_sqm": values.whole_number,
    "building_floors": values.whole_number,
}

PROPERTY_KEY = values.PARCEL_PARTS

# Exclusive upper bound on block, lot and unit, so two can be packed into one sortable number.
PARCEL_PART_LIMIT = 10**9

# The site's price_per_sqm always refers to a property's latest deal, even on historical deals.
UNIT_PRICE = "price / area_sqm"


def to_typed_deals(
    deals: DataFrame, *required_cols: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Parse deal fields and drop rows with a null in any of ``required_cols``.

    Returns the neighborhood, key hash, typed columns and the pass-through columns in ``carried``.
    """
    typed_exprs = {}
    for field, parser in FIELD_PARSERS.items():
        if field == "parcel":
            typed_exprs |= {
                part: values.parcel_part(field, part) for part in PROPERTY_KEY
            }
        else:
            typed_exprs[field] = parser(field)
    if required_cols:
        required_exprs = {
            f"checked_{name}": typed_exprs[name] for name in required_cols
        }
        deals = deals.selectExpr("*", pushdown_barrier(**required_exprs)).dropna(
            subset=list(required_exprs)
        )
        typed_exprs |= dict(zip(required_cols, required_exprs))
    columns = (f"{expr} AS {name}" for name, expr in typed_exprs.items())
    return deals.selectExpr("neighborhood", "key_hash", *columns, *carried)
