"""The retail data model: four entities, their schemas and the shared lineage columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

INGESTION_TS = "ingestion_ts"

# Lineage columns and their types, in bronze column order.
BRONZE_LINEAGE = {
    "source_file_path": "string",
    "source_file_name": "string",
    "snapshot_batch": "string",
    INGESTION_TS: "timestamp_ntz",
    "entity_name": "string",
}

# Lineage columns retained in silver, in silver column order.
SILVER_LINEAGE = (
    "snapshot_batch",
    INGESTION_TS,
    "source_file_path",
    "source_file_name",
)


@dataclass(frozen=True)
class EntityRule:
    """Routes a file to `entity` if its name contains `name_contains` (case-insensitive)."""

    name_contains: str
    entity: str


@dataclass(frozen=True, eq=False)
class Entity:
    """A business entity: its string key and its attributes with their Spark SQL types.

    The order of `attributes` matters. It sets the column order in silver and the tie-break order
    when a file contains multiple rows for the same key.
    """

    name: str
    key: str
    attributes: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """Required source columns: the key followed by the attributes."""
        return [self.key, *self.attributes]


CUSTOMERS = Entity(
    "customers",
    "customer_id",
    {
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "birth_date": "date",
        "city": "string",
        "join_date": "date",
    },
)

PRODUCTS = Entity(
    "products",
    "product_id",
    {
        "product_name": "string",
        "category": "string",
        "sub_category": "string",
        "unit_price": "double",
        "cost_price": "double",
    },
)

STORES = Entity(
    "stores",
    "store_id",
    {"store_name": "string", "city": "string", "region": "string"},
)

TRANSACTIONS = Entity(
    "transactions",
    "transaction_id",
    {
        "sale_date": "date",
        "customer_id": "string",
        "product_id": "string",
        "store_id": "string",
        "quantity": "int",
        "discount": "double",
        "payment_method": "string",
    },
)

DIMENSIONS = (CUSTOMERS, PRODUCTS, STORES)
ENTITIES = (*DIMENSIONS, TRANSACTIONS)

# File name routing rules. The first match wins.
RETAIL_RULES = (
    EntityRule("customer", "customers"),
    EntityRule("product", "products"),
    EntityRule("store", "stores"),
    EntityRule("transaction", "transactions"),
)

# Placeholder customer ID used at the point of sale for shoppers without a customer card.
WALK_IN_CUSTOMER = "C00000000"
