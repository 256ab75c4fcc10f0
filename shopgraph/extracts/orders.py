"""Extract sales orders, order lines and their associated work orders."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.functions.text import stripped, strip_columns, zero_datetime_to_null
from shopgraph.operators.frames import min_row_per_key
from shopgraph.operators.skew import skew_safe_join
from shopgraph.sources.csv_files import select_distinct_ids

# Planning database codes for formally scheduled and non-deleted instructions.
FORMAL_SCHEDULE = 2
NOT_DELETED = "N"
# The database stores neither currency nor status, so every order uses these defaults.
ORDER_CURRENCY = "TWD"
ORDER_STATUS = "confirmed"


@dataclass(frozen=True)
class DueDateRange:
    """Due date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def lines(self, sales_order_df: DataFrame) -> DataFrame:
        """Return the order lines due within this range."""
        due_date = F.col("order_due_date")
        return sales_order_df.filter((due_date >= self.start) & (due_date < self.end))


ORDER_DUE_RANGE = DueDateRange(date(2025, 10, 1), date(2026, 12, 1))
ITEM_DUE_RANGE = DueDateRange(date(2025, 10, 1), date(2025, 12, 1))


def aggregate_sales_orders(lines_df: DataFrame) -> DataFrame:
    """Aggregate lines by order number, taking the minimum creation time, due date and customer independently."""
    return lines_df.groupBy(F.col("order_no").alias("sales_order_id"), "order_no").agg(
        F.min("create_datetime").alias("order_date"),
        F.min("order_due_date").alias("order_requested_due_date"),
        F.lit(ORDER_CURRENCY).alias("currency"),
        F.min("customer_code").alias("customer_id"),
        F.lit(ORDER_STATUS).alias("sales_order_status"),
    )


def get_sales_order_items(lines_df: DataFrame) -> DataFrame:
    """Return the distinct order lines with their raw values. A revised line appears once per version."""
    return lines_df.selectExpr(
        "oid AS sales_order_item_id",
        "seq_no",
        "product_no AS part_id",
        "order_qty AS required_quantity",
        "order_due_date AS item_requested_due_date",
    ).distinct()


def deduplicate_order_lines(sales_order_df: DataFrame) -> DataFrame:
    """Keep the earliest-due version of each order line, with a stripped ``item_id`` and ``product_id``."""
    sort_cols = ["order_due_date", "order_qty", "order_no", "product_no"]
    lines_df = sales_order_df.select(
        stripped("oid").alias("item_id"),
        *sort_cols,
        "seq_no",
        "create_datetime",
        "customer_code",
    )
    deduped_df = min_row_per_key(
        lines_df.filter("item_id IS NOT NULL"), ["item_id"], sort_cols
    )
    return deduped_df.withColumn("product_id", stripped("product_no"))


def get_active_instructions(
    instructions_df: DataFrame,
    schedule_type: int = FORMAL_SCHEDULE,
    delete_flag: str = NOT_DELETED,
) -> DataFrame:
    """Return active instructions with a ``status``. No start time means released, even if an end time is set."""
    status = (
        F.when(zero_datetime_to_null("actual_start_time").isNull(), "released")
        .when(zero_datetime_to_null("actual_end_time").isNull(), "in_progress")
        .otherwise("completed")
    )
    is_active = (F.col("schedule_type") == schedule_type) & (
        F.col("is_mark_as_delete") == delete_flag
    )
    return instructions_df.filter(is_active).withColumn("status", status)


def deduplicate_instructions(active_df: DataFrame) -> DataFrame:
    """Keep one instruction per work order number, chosen deterministically regardless of row order."""
    sort_cols = ["order_oid", "status", "request_quantity"]
    return min_row_per_key(
        active_df.select("work_order_no", *sort_cols), ["work_order_no"], sort_cols
    )


def get_planned_work_orders(instructions_df: DataFrame) -> DataFrame:
    """Return the status and requested quantity for each stripped ``work_order_id`` in the active instructions."""
    active_df = get_active_instructions(instructions_df).withColumn(
        "work_order_no", stripped("work_order_no")
    )
    deduped_df = deduplicate_instructions(active_df.filter("work_order_no IS NOT NULL"))
    return deduped_df.selectExpr(
        "work_order_no AS work_order_id", "status", "request_quantity"
    )


def filter_by_item_ids(active_df: DataFrame, item_ids_df: DataFrame) -> DataFrame:
    """Keep the instructions whose raw order line ID appears in the single-column ``item_ids_df``."""
    return skew_safe_join(
        active_df, item_ids_df.toDF("order_oid"), "order_oid", "left_semi"
    )


def work_orders(active_df: DataFrame) -> DataFrame:
    """Map instructions to the work order file schema."""
    return active_df.selectExpr(
        "work_order_no AS work_order_id",
        "work_order_no",
        "status AS work_order_status",
        "request_quantity AS work_order_quantity_planned",
    )


def get_work_orders_for_lines(
    instructions_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Return ``work_orders`` rows for the active instructions of the given order lines, preserving duplicates."""
    return work_orders(
        filter_by_item_ids(
            get_active_instructions(instructions_df),
            select_distinct_ids([(lines_df, "oid")]),
        )
    )


def _select_distinct_id_pairs(df: DataFrame, **id_cols: str) -> DataFrame:
    return df.select(*strip_columns(**id_cols)).dropna().distinct()


def get_item_work_orders(instructions_df: DataFrame) -> DataFrame:
    """Return the distinct, stripped ``(item_id, work_order_id)`` pairs from the active instructions."""
    return _select_distinct_id_pairs(
        get_active_instructions(instructions_df),
        item_id="order_oid",
        work_order_id="work_order_no",
    )


def build_order_edges(
    sales_order_df: DataFrame, instructions_df: DataFrame
) -> dict[str, DataFrame]:
    """Build distinct, stripped ``(src_id, dst_id)`` edges by type: order to item, item to part, item to work order."""
    return {
        "HAS_ITEM": _select_distinct_id_pairs(
            sales_order_df, src_id="order_no", dst_id="oid"
        ),
        "REQUIRED_PART": _select_distinct_id_pairs(
            sales_order_df, src_id="oid", dst_id="product_no"
        ),
        "CREATES_WORK_ORDER": get_item_work_orders(instructions_df).toDF(
            "src_id", "dst_id"
        ),
    }
