"""Map lake column names (`store_id`) to the PascalCase (`StoreID`) of some feeds and queries."""

from __future__ import annotations

from tillhouse.entities import BRONZE_LINEAGE, ENTITIES

# Columns that don't follow the standard PascalCase conversion.
_NAME_OVERRIDES = {
    "sale_date": "Date",
    "start_at": "__START_AT",
    "end_at": "__END_AT",
    "record_hash": "record_hash",
    **{name: name for name in BRONZE_LINEAGE},
}


def pascal_case(column: str) -> str:
    """Convert a column name to PascalCase. Lineage column names are unchanged."""
    words = [
        word.upper() if word == "id" else word.capitalize()
        for word in column.split("_")
    ]
    return _NAME_OVERRIDES.get(column, "".join(words))


# Maps PascalCase feed headers to lake column names.
PASCAL_CASE_HEADERS = {
    pascal_case(name): name for entity in ENTITIES for name in entity.columns
}
