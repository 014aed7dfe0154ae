"""Validate uploaded order files and merge them into the stored order table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from returnrisk.features.facts import nan_to_null
from returnrisk.ingest.uploads import (
    latest_versions,
    parse_uploads,
    quarantined_records,
    valid_records,
)
from returnrisk.session import run_concurrently
from returnrisk.sources.files import publish
from returnrisk.sources.keyed_table import KeyedTable
from returnrisk.sources.schemas import ORDERS, require_columns


def validate_uploads(
    uploads: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write each record to either ``valid`` or ``quarantine``, and return the two tables."""
    parsed = parse_uploads(uploads)
    valid, quarantine = run_concurrently(
        uploads.sparkSession,
        [
            partial(publish, valid_records(parsed), output_dir, "valid"),
            partial(publish, quarantined_records(parsed), output_dir, "quarantine"),
        ],
    )
    return valid, quarantine


def order_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the order table, keyed by ``order_id``."""
    return KeyedTable(spark, path, ["order_id"])


def store_orders(table: KeyedTable, orders: DataFrame) -> None:
    """Overwrite the table with ``orders``, deduplicated by ``order_id``."""
    require_columns(orders, ORDERS.name, ORDERS.columns)
    table.replace(
        nan_to_null(orders.select(*ORDERS.columns))
        .dropDuplicates(["order_id"])
        .selectExpr(
            "*",
            "bigint(NULL) AS source_record_id",
            "CAST(NULL AS timestamp_ntz) AS source_received_at",
        )
    )


def merge_uploads(table: KeyedTable, records: DataFrame) -> None:
    """Upsert valid upload records into the table.

    Each stored row tracks its source record and is only overwritten by a newer one. The merge is
    therefore idempotent, and files can be applied in any order.
    """
    stored = table.read().filter("source_record_id IS NOT NULL")
    stored_versions = stored.select(
        "order_id", "source_received_at", "source_record_id"
    )
    is_newer = """source_record_id IS NULL
        OR received_at > source_received_at
        OR (received_at = source_received_at AND record_id > source_record_id)"""
    table.upsert(
        latest_versions(records)
        .join(stored_versions, "order_id", "left")
        .filter(is_newer)
        .selectExpr(
            *ORDERS.columns,
            "record_id AS source_record_id",
            "received_at AS source_received_at"
        )
    )
