"""Transform event file rows into events, their relationships and their attributes.

An event id can occur any number of times. Its first accepted row determines the event's type and time, while any row
can link it to additional threads, work orders and so on, and can patch its attributes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgraph.functions.json_objects import (
    is_json_object,
    json_members,
    get_last_member,
)
from shopgraph.functions.parsing import to_instant
from shopgraph.functions.text import stripped, strip_columns
from shopgraph.graph.catalog import (
    BY_AGENT,
    EVENT_RELATIONS,
    ISSUE_RECEIPT,
    RECEIVE_OUTSOURCED,
    STUB_RELATIONS,
    EventRelation,
)
from shopgraph.operators import upsert
from shopgraph.operators.frames import with_column_no_pushdown
from shopgraph.operators.skew import skew_safe_join
from shopgraph.sources.inputs import get_lineage_columns

# Event file fields. A row is accepted only if it has all four required fields.
REQUIRED_FIELDS = ("event_id", "event_type", "occurred_at", "thread_id")
FIELDS = (
    *REQUIRED_FIELDS,
    "sales_order_id",
    "work_order_id",
    "product_segment_id",
    "agent_id",
    "agent_role",
    "source_system",
    "doc_id",
    "attrs",
)

EVENT_COLUMNS = ("event_id", "event_type", "occurred_at")
_MERGED_LOGGED_ROWS_SQL = "coalesce(stored.logged_rows, 0) + new.logged_rows"

EVENT_MERGE_POLICIES = {
    "event_type": upsert.FIRST_NON_NULL,
    "occurred_at": upsert.FIRST_NON_NULL,
    "first_thread_id": upsert.FIRST_NON_NULL,
    "accepted_rows": upsert.ROW_COUNT,
    "first_row_no": upsert.FIRST_ROW_NO,
    "last_row_no": upsert.LAST_ROW_NO,
}
# Policies for rows that the event log confirms are new. They can be counted regardless of row number, and a row that
# precedes an event's stored rows overwrites its type and time.
LOGGED_EVENT_MERGE_POLICIES = {
    **EVENT_MERGE_POLICIES,
    **upsert.first_row_policies("event_type", "occurred_at", "first_thread_id"),
    "accepted_rows": replace(
        upsert.ROW_COUNT,
        combine=f"greatest({upsert.ROW_COUNT.combine}, {_MERGED_LOGGED_ROWS_SQL})",
    ),
    "logged_rows": replace(upsert.ROW_COUNT, combine=_MERGED_LOGGED_ROWS_SQL),
}
AGENT_MERGE_POLICIES = upsert.first_row_policies("agent_role")
ATTRIBUTE_MERGE_POLICIES = upsert.last_row_policies("attr_value")


def accepted_rows(raw_df: DataFrame) -> DataFrame:
    """Return rows with an id, type, thread and valid timestamp. Fields are trimmed, and blanks become null."""
    return (
        parse_event_rows(raw_df)
        .filter("occurred_at IS NOT NULL")
        .drop("line_hash", "rejected")
    )


def parse_event_rows(raw_df: DataFrame) -> DataFrame:
    """Parse and clean all rows. Rejected rows have a null ``occurred_at`` and keep their raw fields in ``rejected``."""
    cleaned_df = raw_df.select(
        "row_no",
        *get_lineage_columns(raw_df),
        F.struct(*FIELDS).alias("line"),
        *strip_columns(
            event_id="event_id",
            event_type="event_type",
            thread_id="thread_id",
            work_order_id="work_order_id",
            segment_id="product_segment_id",
            agent_id="agent_id",
            agent_role="agent_role",
            system_name="source_system",
            doc_id="doc_id",
        ),
        F.col("occurred_at").alias("time_text"),
        "attrs",
    )
    # Combine all four checks into one column so the optimizer does not trim each field again in a separate filter.
    has_required_fields = F.expr(
        "event_id IS NOT NULL AND event_type IS NOT NULL AND thread_id IS NOT NULL"
    )
    return with_column_no_pushdown(
        cleaned_df, "occurred_at", F.when(has_required_fields, to_instant("time_text"))
    ).selectExpr(
        "* EXCEPT (time_text, doc_id, line)",
        f"IF(event_type = '{ISSUE_RECEIPT}', doc_id, NULL) AS produced_receipt_id",
        f"IF(event_type = '{RECEIVE_OUTSOURCED}', doc_id, NULL) AS used_receipt_id",
        "xxhash64(line) AS line_hash",
        "IF(occurred_at IS NULL, line, NULL) AS rejected",
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return rejected rows with their raw values and a ``reason``: ``missing_<field>`` or ``bad_time``."""
    missing_reasons = [
        F.when(stripped(name).isNull(), f"missing_{name}") for name in REQUIRED_FIELDS
    ]
    reason = F.coalesce(
        *missing_reasons, F.when(to_instant("occurred_at").isNull(), "bad_time")
    )
    return raw_df.select(
        "row_no", *FIELDS, *get_lineage_columns(raw_df), reason.alias("reason")
    ).filter("reason IS NOT NULL")


def deduplicate_events(accepted_df: DataFrame) -> DataFrame:
    """Return one row per event, with the values of its first row and its row count."""
    return upsert.fold(
        accepted_df.withColumn("first_thread_id", F.col("thread_id")),
        ["event_id"],
        EVENT_MERGE_POLICIES,
    )


def build_variants(
    accepted_df: DataFrame, relations: Sequence[EventRelation], hot_ids: Sequence[str]
) -> DataFrame:
    """Return one row per event and distinct combination of targets (a variant), with the event-level aggregates.

    ``is_first`` flags one row per event, and ``varies`` flags the few events with multiple variants. Most ids have only
    one or two rows, so map-side aggregation does not help and a single window is used. Skewed ``hot_ids``, such as a
    constant id sent by a faulty terminal, are aggregated across all tasks instead.
    """
    target_columns = [relation.column for relation in relations]
    if not hot_ids:
        return _build_variants_with_window(accepted_df, target_columns)
    is_hot = F.col("event_id").isin(*hot_ids)
    hot_df = accepted_df.filter(is_hot)
    combinations_df = hot_df.groupBy("event_id", *target_columns).agg(
        F.min("row_no").alias("row_no"), F.count("*").alias("rows")
    )
    # Safe to broadcast: there is one row per hot id, and hot ids come from a bounded sample.
    hot_variants_df = combinations_df.join(
        F.broadcast(deduplicate_events(hot_df)), "event_id"
    ).selectExpr(
        "* EXCEPT (row_no, rows)",
        "row_no = first_row_no AS is_first",
        "rows < accepted_rows AS varies",
    )
    return _build_variants_with_window(
        accepted_df.filter(~is_hot), target_columns
    ).unionByName(hot_variants_df)


def build_variants_for_unique_ids(
    accepted_df: DataFrame, relations: Sequence[EventRelation]
) -> DataFrame:
    """Return the same result as ``build_variants`` without a shuffle, for rows whose ids are known to be unique."""
    passthrough_columns = [
        "event_id",
        *[relation.column for relation in relations],
        "row_no",
    ]
    variants_df = upsert.aggregate_unique_rows(
        accepted_df.withColumn("first_thread_id", F.col("thread_id")),
        passthrough_columns,
        EVENT_MERGE_POLICIES,
    )
    return variants_df.selectExpr(
        "* EXCEPT (row_no)", "false AS varies", "row_no = first_row_no AS is_first"
    )


def _build_variants_with_window(
    accepted_df: DataFrame, target_columns: Sequence[str]
) -> DataFrame:
    window_spec = f"PARTITION BY xxhash64(event_id), event_id ORDER BY {', '.join(target_columns)}, row_no"
    unbounded_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    targets_struct = f"struct({', '.join(target_columns)})"
    windowed_df = accepted_df.withColumn(
        "first_thread_id", F.col("thread_id")
    ).selectExpr(
        "event_id",
        *target_columns,
        "row_no",
        *[
            f"{policy.aggregate(name)} {unbounded_window} AS {name}"
            for name, policy in EVENT_MERGE_POLICIES.items()
        ],
        f"first({targets_struct}) {unbounded_window} <> last({targets_struct}) {unbounded_window} AS varies",
        f"lag({targets_struct}) OVER ({window_spec}) <=> {targets_struct} AS is_repeat",
    )
    return windowed_df.filter("NOT is_repeat").selectExpr(
        "* EXCEPT (row_no, is_repeat)", "row_no = first_row_no AS is_first"
    )


def _unpivot_targets(
    df: DataFrame,
    relations: Sequence[EventRelation],
    tag_field: str,
    output_columns: tuple[str, str],
) -> DataFrame:
    """Return one row per input row and non-null target, tagged with the relation's ``tag_field`` value."""
    stack_args = ", ".join(
        f"'{getattr(relation, tag_field)}', {relation.column}" for relation in relations
    )
    stacked_df = df.selectExpr(
        "*", f"stack({len(relations)}, {stack_args}) AS ({', '.join(output_columns)})"
    )
    return stacked_df.filter(f"{output_columns[1]} IS NOT NULL")


def build_event_edges(
    variants_df: DataFrame, relations: Sequence[EventRelation]
) -> DataFrame:
    """Build edges, with the event's type and time, from the output of ``build_variants``.

    Only events with multiple variants can produce duplicate edges.
    """
    return _unpivot_targets(
        variants_df, relations, "type", ("rel_type", "target_id")
    ).select("rel_type", *EVENT_COLUMNS, "target_id")


def explode_node_references(
    df: DataFrame, relations: Sequence[EventRelation] = STUB_RELATIONS
) -> DataFrame:
    """Return one row per referenced work order, segment, system and receipt, adding ``node_label`` and ``node_key``."""
    return _unpivot_targets(df, relations, "target", ("node_label", "node_key"))


def get_referenced_keys(
    accepted_df: DataFrame, relations: Sequence[EventRelation] = STUB_RELATIONS
) -> DataFrame:
    """Return the distinct ``(node_label, node_key)`` pairs that the rows reference."""
    return (
        explode_node_references(accepted_df, relations)
        .select("node_label", "node_key")
        .distinct()
    )


def get_first_references(accepted_df: DataFrame) -> DataFrame:
    """Return one row per referenced node (and per role, for agents) with the first ``row_no`` that references it.

    Each key stays in its relation's column, so this small result yields the same threads, agents and stubs as the
    full input.
    """
    agent_role = F.expr(
        f"IF(node_label = '{BY_AGENT.target}', agent_role, NULL) AS agent_role"
    )
    grouped_references = explode_node_references(accepted_df, EVENT_RELATIONS).groupBy(
        "node_label", "node_key", agent_role
    )
    key_exprs = [
        f"IF(node_label = '{relation.target}', node_key, NULL) AS {relation.column}"
        for relation in EVENT_RELATIONS
    ]
    return grouped_references.agg(F.min("row_no").alias("row_no")).selectExpr(
        "row_no", "agent_role", *key_exprs
    )


def join_targets(events_df: DataFrame, target_dfs: Sequence[DataFrame]) -> DataFrame:
    """Left join events to each target DataFrame on ``event_id``, producing every combination of an event's targets."""
    return reduce(
        lambda acc, target_df: skew_safe_join(acc, target_df, "event_id", "left"),
        target_dfs,
        events_df,
    )


def agents(accepted_df: DataFrame) -> DataFrame:
    """Return one row per agent. The first row that references it permanently sets its role, even if that is null."""
    return upsert.fold(
        accepted_df.filter("agent_id IS NOT NULL"), ["agent_id"], AGENT_MERGE_POLICIES
    )


def build_attribute_patches(accepted_df: DataFrame) -> DataFrame:
    """Return ``(event_id, attr_key, attr_value)`` with the latest value for each key. A null value deletes the key."""
    members_df = accepted_df.select(
        "event_id",
        "row_no",
        F.posexplode(json_members("attrs")).alias("place", "member"),
    )
    members_df = members_df.selectExpr(
        "event_id",
        "row_no",
        "place",
        "member.key AS attr_key",
        "member.value AS attr_value",
    )
    return upsert.fold(
        members_df,
        ["event_id", "attr_key"],
        ATTRIBUTE_MERGE_POLICIES,
        "struct(row_no, place)",
    )


def build_patches_for_unique_ids(accepted_df: DataFrame) -> DataFrame:
    """Return the same result as ``build_attribute_patches``, for rows whose ids are unique.

    If a JSON object contains duplicate keys, the last value is kept.
    """

    def to_sortable_struct(member: Column, position: Column) -> Column:
        return F.struct(
            member["key"].alias("attr_key"),
            position.alias("place"),
            member["value"].alias("attr_value"),
        )

    sorted_members = F.sort_array(
        F.transform(json_members("attrs"), to_sortable_struct)
    )
    parsed_df = with_column_no_pushdown(
        accepted_df.select("event_id", "row_no", "attrs"), "members", sorted_members
    )
    last_per_key_sql = "filter(members, (member, place) -> NOT member.attr_key <=> get(members, place + 1).attr_key)"
    members_df = parsed_df.selectExpr(
        "event_id", "row_no AS last_row_no", f"inline({last_per_key_sql})"
    )
    return members_df.select("event_id", "attr_key", "attr_value", "last_row_no")


def attribute_values(accepted_df: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Return ``event_id`` and the merged value of each requested attribute. Shuffles one row per event.

    ``keys`` maps output column names to attribute keys.
    """
    # Skip parsing JSON that contains neither a requested key nor an escape sequence, since it cannot match.
    may_contain_key = reduce(
        or_,
        [F.contains("attrs", F.lit(substring)) for substring in (*keys.values(), "\\")],
    )
    parsed_df = accepted_df.filter(may_contain_key).select(
        "event_id", "row_no", json_members("attrs").alias("members")
    )
    extracted_df = parsed_df.withColumns(
        {name: get_last_member("members", key) for name, key in keys.items()}
    )
    merged_df = upsert.fold(
        extracted_df, ["event_id"], dict.fromkeys(keys, upsert.LAST_NON_NULL)
    )
    return merged_df.selectExpr(
        "event_id", *[f"{name}.value AS {name}" for name in keys]
    )


def has_malformed_attrs() -> Column:
    """Return a condition that is true when ``attrs`` is neither blank nor a single JSON object."""
    return stripped("attrs").isNotNull() & ~is_json_object("attrs")


def unreadable_attrs(accepted_df: DataFrame) -> DataFrame:
    """Return the rows whose ``attrs`` is neither blank nor a single JSON object."""
    return accepted_df.filter(has_malformed_attrs()).select(
        "row_no", "event_id", "attrs", *get_lineage_columns(accepted_df)
    )
