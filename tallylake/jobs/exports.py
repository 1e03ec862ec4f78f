"""Load the feeds that arrive as full exports: vendor payments and tickets from other platforms."""

from pyspark.sql import DataFrame

from tallylake.plans import platforms, vendor
from tallylake.runtime.threads import run_concurrently
from tallylake.storage.lake import Lake
from tallylake.storage.table import Table, TableSpec
from tallylake.tickets import TICKETS

VENDOR_PAYMENTS = TableSpec(
    "silver",
    "vendor_payments",
    "row_no bigint, record_id bigint, amount double, created_at timestamp_ntz, revenue_bucket string",
)
ALL_TICKETS = TableSpec(
    "silver", "all_tickets", f"platform string, {TICKETS.field_schema}"
)
REJECTED_PLATFORM_TICKETS = TableSpec(
    "silver",
    "rejected_platform_tickets",
    "delivery_no bigint, platform string, ticket_no bigint, listing_id string, title string, place string, "
    "tier string, amount string, status string, sold_at string, attendee_email_hash string, loaded_at timestamp_ntz",
)


def load_vendor_export(lake: Lake, export_df: DataFrame) -> Table:
    """Overwrite the payments table with the cleaned ``export_df``."""
    table = lake.table(VENDOR_PAYMENTS)
    table.replace(vendor.clean_export(export_df))
    return table


def combine_platforms(
    lake: Lake, tickets_df: DataFrame, deliveries_df: DataFrame
) -> Table:
    """Overwrite the cross-platform tickets table and its quarantine table. Neither stores plaintext emails."""
    table = lake.table(ALL_TICKETS)
    run_concurrently(
        lake.spark,
        lambda: table.replace(platforms.all_tickets(tickets_df, deliveries_df)),
        lambda: lake.table(REJECTED_PLATFORM_TICKETS).replace(
            platforms.unkeyed_deliveries(deliveries_df)
        ),
    )
    return table
