"""Process model: event types and the transition rules that define which type triggers which."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.functions.text import empty_to_null, stripped, strip_columns
from shopgraph.operators import upsert

TYPE_COLUMNS = ("event_type", "label_zh_tw", "description")
RULE_COLUMNS = ("from_type", "to_type", "guard", "guard_zh", "notes")

TYPE_MERGE_POLICIES = upsert.last_provided_policies(*TYPE_COLUMNS[1:])
# The last row for a rule overwrites all of its columns, so an update can also clear a guard.
RULE_MERGE_POLICIES = upsert.last_row_policies(*RULE_COLUMNS[2:])

_SUPPORTED_GUARD_PATTERN = r"\A([A-Za-z0-9_]+)=([A-Za-z0-9_]+)\z"


def event_types(df: DataFrame) -> DataFrame:
    """Return one row per declared event type, with its last non-empty label and description."""
    cleaned_df = df.select(
        "row_no",
        stripped("event_type").alias("event_type"),
        empty_to_null("event_type_zh_tw").alias("label_zh_tw"),
        empty_to_null("description").alias("description"),
    )
    return upsert.fold(
        cleaned_df.filter("event_type IS NOT NULL"), ["event_type"], TYPE_MERGE_POLICIES
    )


def rules(df: DataFrame, event_types_df: DataFrame) -> DataFrame:
    """Deduplicate rules by pair of declared event types. ``guard``, ``guard_zh`` and ``notes`` are never null."""
    text_cols = [F.expr(f"coalesce({name}, '') AS {name}") for name in RULE_COLUMNS[2:]]
    cleaned_df = df.select(
        "row_no", *strip_columns(from_type="from_type", to_type="to_type"), *text_cols
    )
    for join_key in ("from_type", "to_type"):
        cleaned_df = cleaned_df.join(
            event_types_df.selectExpr(f"event_type AS {join_key}"),
            join_key,
            "left_semi",
        )
    return upsert.fold(cleaned_df, ["from_type", "to_type"], RULE_MERGE_POLICIES)


def parse_guards(rules: DataFrame) -> DataFrame:
    """Strip each ``guard`` (null if blank) and split ``key=value`` into ``guard_key`` and ``guard_value``.

    Any other guard format is unsupported and leaves both columns null.
    """
    return rules.withColumn("guard", stripped("guard")).selectExpr(
        "from_type",
        "to_type",
        "guard",
        f"nullif(regexp_extract(guard, r'{_SUPPORTED_GUARD_PATTERN}', 1), '') AS guard_key",
        f"nullif(regexp_extract(guard, r'{_SUPPORTED_GUARD_PATTERN}', 2), '') AS guard_value",
    )


def get_expected_next_types(rules: DataFrame) -> DataFrame:
    """Collect the declared event types that each ``from_type`` can trigger into the sorted array ``expected_next``."""
    return rules.groupBy("from_type").agg(
        F.sort_array(F.collect_list("to_type")).alias("expected_next")
    )
