"""Parse and deduplicate node file lines into one typed row per node.

Any set of labels is processed in one scan and one shuffle. Properties are mapped to *slots*, generic columns shared by
all labels (e.g. the second numeric property), which keeps shuffled rows narrow regardless of the number of labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.functions.parsing import to_date, to_integer, to_number, to_time
from shopgraph.functions.text import stripped
from shopgraph.graph.catalog import (
    DATE,
    INTEGER,
    LABELS,
    NUMBER,
    TEXT,
    TIME,
    NodeLabel,
    Property,
)
from shopgraph.graph.extracted import extract_nodes
from shopgraph.operators import upsert
from shopgraph.operators.frames import union_all, with_column_no_pushdown
from shopgraph.operators.key_filter import MATCH_ALL_FILTER, BloomFilter
from shopgraph.operators.upsert import MergePolicy
from shopgraph.sources.inputs import Inputs, get_lineage_columns

# Dates and times are parsed per line, because an invalid value rejects the line. Numbers are parsed after the last
# provided string has been selected, so that an invalid number overwrites the previous value with null.
_PER_LINE_PARSERS = {DATE: to_date, TIME: to_time}
_PER_NODE_PARSERS = {NUMBER: to_number, INTEGER: to_integer}

NODE_KEY = ("node_label", "node_key")
VALUE_COLUMNS = {
    "text_value": [TEXT],
    "number_value": [NUMBER, INTEGER],
    "time_value": [TIME, DATE],
}

# Node provenance: whether the node appears in an extract, and which node file lines were merged into it.
_PROVENANCE_POLICIES = {
    "in_extract": upsert.GREATEST,
    "file_rows": MergePolicy(
        "count_if(is_new_line)", upsert.SUM.combine, "IF(is_new_line, 1L, 0L)"
    ),
    "first_row_no": upsert.FIRST_ROW_NO,
    "last_row_no": upsert.LAST_ROW_NO,
}


def _get_properties_by_slot(label: NodeLabel) -> dict[str, Property]:
    """Return the label's properties, keyed by slot name."""
    slots, kind_counts = {}, Counter()
    for prop in label.properties:
        kind_counts[prop.kind] += 1
        slots[f"{prop.kind}_{kind_counts[prop.kind]}"] = prop
    return slots


def _get_slot_types(labels: Sequence[NodeLabel]) -> dict[str, str]:
    return {
        slot: prop.kind
        for label in labels
        for slot, prop in _get_properties_by_slot(label).items()
    }


def _to_sql_literals(names: Sequence[str | None]) -> str:
    return ", ".join("NULL" if name is None else f"'{name}'" for name in names)


def _coalesce_cells_sql(headers_by_label: Sequence[Sequence[str]]) -> str:
    """Build SQL that selects a row's first non-empty cell among the headers for its ``label_index``."""
    cell_exprs = []
    for names in zip_longest(*headers_by_label):
        header = (
            _to_sql_literals(names)
            if len(names) == 1
            else f"get(array({_to_sql_literals(names)}), label_index)"
        )
        cell_exprs.append(f"nullif(cells[{header}], '')")
    return f"coalesce({', '.join([*cell_exprs, 'string(NULL)'])})"


def parse_node_rows(inputs: Inputs, labels: Sequence[NodeLabel] = LABELS) -> DataFrame:
    """Parse the labels' lines into ``node_key``, slot columns and a rejection ``reason`` (null for valid lines).

    Rejected lines keep their ``cells`` as JSON. Lines with unknown labels are included when all labels are requested.
    """
    with_extracts = inputs.files_hold_extracts
    names = _to_sql_literals([label.name for label in labels])
    df = (
        inputs["node_rows"]
        if len(labels) == len(LABELS)
        else inputs["node_rows"].filter(f"node_label IN ({names})")
    )

    cell_exprs = {
        "key_cell": _coalesce_cells_sql([label.key_headers for label in labels])
    }
    for slot in _get_slot_types(labels):
        properties = [_get_properties_by_slot(label).get(slot) for label in labels]
        headers = [
            prop.accepted_headers(with_extracts) if prop else () for prop in properties
        ]
        cell_exprs[f"cell_{slot}"] = _coalesce_cells_sql(headers)
    df = df.selectExpr(
        "*", f"int(array_position(array({names}), node_label)) - 1 AS label_index"
    )
    df = df.selectExpr("*", *[f"{expr} AS {name}" for name, expr in cell_exprs.items()])

    parsed_columns = {"node_key": stripped("key_cell")}
    rejection_rules = {
        "label_index < 0": "unknown_label",
        "node_key IS NULL": "blank_key",
    }
    for slot, kind in _get_slot_types(labels).items():
        if kind in _PER_LINE_PARSERS:
            parsed_columns[slot] = _PER_LINE_PARSERS[kind](
                f"cell_{slot}", fractions=with_extracts
            )
            rejection_rules[f"cell_{slot} IS NOT NULL AND {slot} IS NULL"] = (
                "bad_date" if kind == DATE else "bad_time"
            )
        else:
            parsed_columns[slot] = F.expr(f"cell_{slot}")
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for condition, reason in rejection_rules.items()
    )
    df = with_column_no_pushdown(
        df.withColumns(parsed_columns), "reason", F.expr(f"CASE {when_clauses} END")
    )
    cells_if_rejected = "IF(reason IS NULL, NULL, to_json(cells)) AS cells"
    columns = [
        "row_no",
        "load_no",
        "node_label",
        *parsed_columns,
        "reason",
        *get_lineage_columns(df),
    ]
    return df.selectExpr(*columns, cells_if_rejected)


def get_valid_lines(
    parsed_df: DataFrame, labels: Sequence[NodeLabel], is_new: str = "true"
) -> DataFrame:
    """Return valid lines as a node source. ``is_new`` is a SQL predicate for lines the store has not counted yet."""
    columns = ["row_no", "node_label", "node_key", *_get_slot_types(labels)]
    return parsed_df.filter("reason IS NULL").selectExpr(
        *columns, f"{is_new} AS is_new_line", "false AS in_extract"
    )


def get_extract_sources(inputs: Inputs, labels: Sequence[NodeLabel]) -> list[DataFrame]:
    """Return the extracts as node sources. Unlike node file lines, their rows have no ``row_no``."""
    sources = []
    for label in labels:
        df = extract_nodes(inputs, label)
        if df is None:
            continue
        slot_exprs = [
            f"CAST({prop.name} AS {prop.kind if prop.kind in _PER_LINE_PARSERS else TEXT}) AS {slot}"
            for slot, prop in _get_properties_by_slot(label).items()
            if prop.name in df.columns
        ]
        sources.append(
            df.selectExpr(
                f"'{label.name}' AS node_label",
                "node_key",
                "true AS in_extract",
                *slot_exprs,
            )
        )
    return sources


def get_node_sources(inputs: Inputs, labels: Sequence[NodeLabel]) -> list[DataFrame]:
    """Return all node file and extract sources for the labels, with properties in slot columns."""
    return [
        get_valid_lines(parse_node_rows(inputs, labels), labels),
        *get_extract_sources(inputs, labels),
    ]


def get_source_keys(inputs: Inputs, labels: Sequence[NodeLabel]) -> DataFrame:
    """Return ``(node_label, node_key)`` for the nodes in node files or extracts. May contain duplicates."""
    return union_all(
        source.select("node_label", "node_key")
        for source in get_node_sources(inputs, labels)
    )


def deduplicate_nodes(
    sources: Sequence[DataFrame],
    labels: Sequence[NodeLabel],
    stubs_df: DataFrame | None = None,
    duplicate_keys: BloomFilter = MATCH_ALL_FILTER,
) -> DataFrame:
    """Merge ``sources`` and ``stubs_df`` into one row of slot columns per node.

    Extracts are ordered before all node files, and each slot takes the last provided value. ``duplicate_keys`` must
    match every node that has multiple rows. Only matching rows are shuffled.
    """
    if stubs_df is not None:
        sources = [
            *sources,
            stubs_df.selectExpr("node_label", "node_key", "false AS in_extract"),
        ]
    policies = (
        upsert.last_provided_policies(*_get_slot_types(labels)) | _PROVENANCE_POLICIES
    )
    df = union_all(sources)
    order = f"coalesce(row_no, {-(2**63)})"
    deduped_df = upsert.fold(
        duplicate_keys.matching(df, NODE_KEY), NODE_KEY, policies, order
    )
    if duplicate_keys is MATCH_ALL_FILTER:
        return deduped_df
    return deduped_df.unionByName(
        upsert.aggregate_unique_rows(
            duplicate_keys.others(df, NODE_KEY), NODE_KEY, policies, order
        )
    )


def to_typed_nodes(deduped_df: DataFrame, label: NodeLabel) -> DataFrame:
    """Convert single-label output of ``deduplicate_nodes`` to named, typed key and property columns."""
    slots = _get_properties_by_slot(label)
    values = [
        _PER_NODE_PARSERS.get(prop.kind, F.expr)(slot).alias(prop.name)
        for slot, prop in slots.items()
    ]
    row_no_columns = [
        F.expr(f"{slot}_row_no AS {prop.name}_row_no") for slot, prop in slots.items()
    ]
    return deduped_df.select(
        F.expr(f"node_key AS {label.id_column}"),
        *values,
        *row_no_columns,
        *_PROVENANCE_POLICIES,
    )


def get_merge_policies(label: NodeLabel) -> Mapping[str, MergePolicy]:
    """Return the per-column policies for merging the output of ``to_typed_nodes`` into stored nodes."""
    return _PROVENANCE_POLICIES | upsert.last_provided_policies(
        *[prop.name for prop in label.properties]
    )


def explode_property_values(inputs: Inputs) -> DataFrame:
    """Return one row per valid node file line and provided ``property``, with the typed ``value`` as a struct.

    The struct has one field per property kind. All fields are null for a number that cannot be parsed.
    """
    stack_args = []
    for slot, kind in _get_slot_types(LABELS).items():
        pairs = [
            f"'{label.name}', '{_get_properties_by_slot(label)[slot].name}'"
            for label in LABELS
            if slot in _get_properties_by_slot(label)
        ]
        as_text, as_time = (
            ("NULL", slot) if kind in _PER_LINE_PARSERS else (slot, "NULL")
        )
        stack_args.append(
            f"map({', '.join(pairs)})[node_label], '{kind}', string({as_text}), CAST({as_time} AS {TIME})"
        )
    stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (property, kind, cell, time)"
    valid_df = parse_node_rows(inputs).filter("reason IS NULL")
    values_df = valid_df.selectExpr(
        "node_label", "node_key", "row_no", "load_no", stack_sql
    )
    values_df = values_df.dropna("all", subset=["cell", "time"])
    parsers = {
        "text": (TEXT, F.col),
        "number": (NUMBER, to_number),
        "integer": (INTEGER, to_integer),
    }
    fields = [
        F.when(F.col("kind") == kind, parse("cell")).alias(name)
        for name, (kind, parse) in parsers.items()
    ]
    return values_df.withColumn("value", F.struct(*fields, "time")).drop(
        "kind", "cell", "time"
    )


def unpivot_properties_sql(properties: Sequence[tuple[str, str, str]]) -> str:
    """Build SQL that unpivots each ``(property, expression, kind)`` into a row, so all kinds share one schema.

    Each value goes in ``text_value``, ``number_value`` or ``time_value``, depending on its kind.
    """
    stack_args = []
    for name, expr, kind in properties:
        stack_args.append(f"'{name}'")
        stack_args.extend(
            f"CAST({expr if kind in kinds else 'NULL'} AS {kinds[0]})"
            for kinds in VALUE_COLUMNS.values()
        )
    return f"stack({len(properties)}, {', '.join(stack_args)}) AS (property, {', '.join(VALUE_COLUMNS)})"


def to_property_rows(nodes_df: DataFrame, label: NodeLabel) -> DataFrame:
    """Unpivot typed nodes into one row per non-null property, plus one for the key."""
    properties = [
        ("key", label.id_column, TEXT),
        *[(prop.name, prop.name, prop.kind) for prop in label.properties],
    ]
    key_exprs = [f"'{label.name}' AS node_label", f"{label.id_column} AS node_key"]
    unpivoted_df = nodes_df.selectExpr(*key_exprs, unpivot_properties_sql(properties))
    return unpivoted_df.dropna("all", subset=list(VALUE_COLUMNS))
