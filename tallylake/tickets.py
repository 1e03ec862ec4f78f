"""Ticket pipeline definitions: the source, Gold tables and data quality checks."""

from dataclasses import replace

from tallylake.operators.checks import AcceptedValues, NotNull, Suite, Unique
from tallylake.sources.declaration import MONEY, TIME, Field, Source
from tallylake.storage.table import TableSpec

TICKETS = Source(
    name="box_office",
    entity="tickets",
    key="ticket_id",
    time="purchase_timestamp",
    fields=(
        Field("ticket_id"),
        Field("event_id"),
        Field("event_name"),
        Field("venue"),
        Field("category"),
        Field("price", MONEY),
        Field("currency"),
        Field("status", rename="ticket_status"),
        Field("purchase_timestamp", TIME, reject_as="bad_timestamp"),
        Field("attendee_email_hash"),
    ),
    version_order=("loaded_at", "batch_id", "ticket_data"),
    record_column="ticket_data",
    entity_column="entity_name",
)

# The API delivers records in order, so deduplication keeps the last version of a ticket sent within a load.
API_TICKETS = replace(
    TICKETS, version_order=("loaded_at", "batch_id", "source_file", "record_no")
)

# Accepted business values, and the ticket statuses excluded from revenue.
CATEGORIES = ("VIP", "Premium", "Standard", "General Admission")
STATUSES = ("confirmed", "pending", "cancelled", "refunded")
CURRENCIES = ("USD",)
UNSOLD_STATUSES = ("cancelled", "refunded")

DIM_EVENTS = TableSpec(
    "gold",
    "dim_events",
    "event_key bigint, event_id string, event_name string, venue string, created_at timestamp_ntz",
)
FACT_REVENUE = TableSpec(
    "gold",
    "fact_revenue",
    "revenue_date date, event_id string, event_name string, category string, "
    "total_tickets bigint, total_revenue decimal(20,2), avg_ticket_price decimal(21,2)",
)
# The incrementally updated revenue table, which also stores the denominator of each average.
RUNNING_REVENUE = TableSpec(
    "gold",
    "running_revenue",
    f"{FACT_REVENUE.schema}, priced_tickets bigint",
    period="trunc(revenue_date, 'week')",
)

CHECKS: Suite = {
    "fact_tickets": (
        NotNull("ticket_id"),
        Unique("ticket_id"),
        NotNull("event_id"),
        AcceptedValues("category", CATEGORIES),
        AcceptedValues("ticket_status", STATUSES),
        AcceptedValues("currency", CURRENCIES),
    ),
    "dim_events": (
        NotNull("event_key"),
        Unique("event_key"),
        NotNull("event_id"),
        Unique("event_id"),
        NotNull("event_name"),
    ),
    "fact_revenue": (
        NotNull("revenue_date"),
        NotNull("event_id"),
        NotNull("total_tickets"),
        NotNull("total_revenue"),
    ),
}
