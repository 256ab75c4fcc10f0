"""Change history of each property in the node files, including the values that merging overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.graph.nodes import explode_property_values
from shopgraph.operators.ordered import OrderedGroups
from shopgraph.sources.inputs import Inputs
from shopgraph.sources.scratch import Scratch, save


def compute_property_changes(inputs: Inputs) -> DataFrame:
    """Return one row per change to a property's typed value, valid until ``to_row_no`` (null for the current value).

    Every property starts as null. Repeating the current value is not a change, and an unparseable number resets the
    property to null.
    """
    series_key = F.concat_ws("/", "node_label", "property", "node_key")
    with Scratch(inputs.spark) as scratch:
        property_values = scratch.save(
            explode_property_values(inputs).withColumns(
                {"series": series_key, "age": F.bitwise_not("row_no")}
            )
        )
        # Sorting by age reverses row_no order, so with_next returns the previous value.
        with_previous_df = OrderedGroups(
            property_values.rows, "series", ["age"], property_values.row_count
        ).with_next(before="value")
        is_unchanged = " AND ".join(
            f"value.{field} <=> before.{field}"
            for field in ("text", "number", "integer", "time")
        )
        changes = save(
            with_previous_df.filter(f"NOT ({is_unchanged})").drop("before", "age")
        )
    history_df = OrderedGroups(
        changes.rows, "series", ["row_no"], changes.row_count
    ).with_next(to_row_no="row_no")
    return history_df.selectExpr(
        *(
            "node_label",
            "node_key",
            "property",
            "row_no AS from_row_no",
            "load_no",
            "to_row_no",
        ),
        "value.text AS text_value",
        "coalesce(value.number, double(value.integer)) AS number_value",
        "value.time AS time_value",
    )
