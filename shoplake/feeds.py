"""Feed specifications.

The lake carries three event feeds.  Each arrives as JSON messages on a topic,
lands unvalidated in a raw (bronze) table, and is cleaned into a clean (silver)
table by the same recipe: keep one row per id, require some fields, require one
numeric field to be positive, and allow only listed values in one text field.
A :class:`Feed` holds everything that differs between the feeds, so operators
and jobs are written once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Source-position and ingestion columns that the ingest job adds to the payload.
LINEAGE_COLUMNS = ("kafka_partition", "kafka_offset", "ingestion_timestamp")

_TYPES: dict[str, DataType] = {"string": StringType(), "double": DoubleType(), "int": IntegerType()}


@dataclass(frozen=True)
class Feed:
    """One event feed and its cleaning rules."""

    name: str
    topic: str
    payload_ddl: str
    key: str
    # Required columns in the order their null checks apply, each with the
    # reason code given to a row that fails it.
    required: tuple[tuple[str, str], ...]
    positive: str
    positive_reason: str
    allowed_column: str
    allowed_values: tuple[str, ...]
    allowed_reason: str
    # Name of the event-time column in the staging view.
    time_name: str

    @property
    def payload_fields(self) -> list[tuple[str, str]]:
        """(name, type) of each payload field, in order."""
        return [tuple(part.strip().split(" ")) for part in self.payload_ddl.split(",")]

    @property
    def payload_schema(self) -> StructType:
        """The payload's JSON schema; every field is nullable."""
        return StructType([StructField(n, _TYPES[t], True) for n, t in self.payload_fields])

    @property
    def payload_columns(self) -> list[str]:
        return [n for n, _ in self.payload_fields]

    @property
    def raw_columns(self) -> list[str]:
        return self.payload_columns + list(LINEAGE_COLUMNS)

    @property
    def bronze_table(self) -> str:
        return f"{self.name}_bronze"

    @property
    def topic_table(self) -> str:
        return f"{self.name}_topic"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def staging_view(self) -> str:
        return f"stg_{self.name}"


ORDERS = Feed(
    name="orders",
    topic="orders",
    payload_ddl=(
        "order_id string, user_id string, product_id string, amount double, "
        "status string, timestamp string"
    ),
    key="order_id",
    required=(
        ("order_id", "null_order_id"),
        ("user_id", "null_user_id"),
        ("product_id", "null_product_id"),
        ("amount", "null_amount"),
        ("status", "null_status"),
    ),
    positive="amount",
    positive_reason="amount_not_positive",
    allowed_column="status",
    # Order statuses accepted by the clean orders table.
    allowed_values=("placed", "confirmed", "shipped", "delivered", "cancelled"),
    allowed_reason="status_not_allowed",
    time_name="order_timestamp",
)

SESSIONS = Feed(
    name="sessions",
    topic="user_sessions",
    payload_ddl=(
        "session_id string, user_id string, page_viewed string, duration_seconds int, "
        "device string, timestamp string"
    ),
    key="session_id",
    required=(
        ("session_id", "null_session_id"),
        ("user_id", "null_user_id"),
        ("page_viewed", "null_page_viewed"),
        ("duration_seconds", "null_duration"),
    ),
    positive="duration_seconds",
    positive_reason="duration_not_positive",
    allowed_column="device",
    # Devices accepted by the clean sessions table.
    allowed_values=("mobile", "desktop", "tablet"),
    allowed_reason="device_not_allowed",
    time_name="session_timestamp",
)

INVENTORY = Feed(
    name="inventory",
    topic="inventory_updates",
    payload_ddl=(
        "event_id string, product_id string, warehouse_id string, quantity int, "
        "action string, timestamp string"
    ),
    key="event_id",
    required=(
        ("event_id", "null_event_id"),
        ("product_id", "null_product_id"),
        ("warehouse_id", "null_warehouse_id"),
        ("quantity", "null_quantity"),
    ),
    positive="quantity",
    positive_reason="quantity_not_positive",
    allowed_column="action",
    # Inventory actions accepted by the clean inventory table.
    allowed_values=("restock", "sale", "return", "adjustment"),
    allowed_reason="action_not_allowed",
    time_name="inventory_timestamp",
)

FEEDS: dict[str, Feed] = {f.name: f for f in (ORDERS, SESSIONS, INVENTORY)}


def feed(name: str) -> Feed:
    """Look up a feed by name (orders, sessions or inventory)."""
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}") from None
