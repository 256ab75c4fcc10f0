"""Dataset variants for stress-testing the jobs. All edge-case values here are synthetic."""

from __future__ import annotations

from pathlib import Path

import duckdb

from shopgraph.sources.inputs import SCHEMAS

# Column overrides per table. one_in(n, parts, salt) selects about 1/parts of the rows, a different subset per salt.
_EDGE_CASE_VALUES = {
    "salesorder": {
        "order_no": "CASE WHEN one_in(n, 3, 1) THEN 'SO-HOT' WHEN one_in(n, 20, 2) THEN NULL ELSE order_no END",
        "oid": "CASE WHEN one_in(n, 10, 3) THEN ' 000000000007' WHEN one_in(n, 25, 4) THEN NULL ELSE oid END",
        "customer_code": "IF(one_in(n, 9, 5), '', IF(one_in(n, 9, 6), e'a,\"b\"\\r\\n', customer_code))",
        "order_due_date": "IF(one_in(n, 15, 7), NULL, order_due_date)",
        "create_datetime": "IF(one_in(n, 5, 8), create_datetime + INTERVAL 250 MILLISECOND, create_datetime)",
    },
    "kanban_produceinstruction": {
        "work_order_no": "IF(one_in(n, 3, 1), 'MO-STANDING', IF(one_in(n, 20, 2), NULL, work_order_no))",
        "order_oid": "IF(one_in(n, 10, 3), '000000000007', order_oid)",
        "request_quantity": "IF(one_in(n, 10, 4), NULL, request_quantity)",
    },
    "material": {"part_no": "IF(one_in(n, 10, 1), 'FX-000001' || chr(160), part_no)"},
    "bom": {
        "parent_uuid": "IF(one_in(n, 3, 1), (SELECT min(parent_uuid) FROM original), parent_uuid)",
        "bom_uuid": "IF(one_in(n, 40, 2), NULL, bom_uuid)",
        "part_no": "IF(one_in(n, 25, 3), 'FX-000001', part_no)",
    },
    "shop_events": {
        "thread_id": "IF(one_in(n, 3, 1), 'MO-STANDING#SG-REFILL', thread_id)",
        "occurred_at": "IF(one_in(n, 6, 1), '2025-10-01T00:00Z', occurred_at)",
        "event_id": "IF(one_in(n, 3, 2), 'EV-STUCK', event_id)",
        "agent_id": "IF(one_in(n, 3, 2) OR one_in(n, 4, 3), 'AUTO', agent_id)",
        "product_segment_id": "IF(one_in(n, 3, 2), 'SG00-00000' || n % 4, product_segment_id)",
        "doc_id": "IF(one_in(n, 3, 2) OR one_in(n, 3, 4), 'GR-HOT', doc_id)",
    },
    "edge_rows": {
        "dst_id": "IF(rel_type = 'SCHEDULED_AT_WORK_CENTER' AND one_in(n, 2, 1), '0071', dst_id)",
        "src_id": "IF(one_in(n, 30, 2), NULL, src_id)",
    },
}


def write_edge_case_dataset(source_dir: str, target_dir: Path) -> str:
    """Write a copy with hot keys on a third of the rows, tied timestamps, and nulls and duplicates in planning data."""
    with duckdb.connect() as connection:
        connection.execute(
            "CREATE MACRO one_in(n, parts, salt) AS md5_number(n || ':' || salt) % parts = 0"
        )
        for name, schema in SCHEMAS.items():
            connection.execute(
                f"CREATE OR REPLACE VIEW original AS FROM '{source_dir}/{name}.parquet'"
            )
            overrides = ", ".join(
                f"{expr} AS {column}"
                for column, expr in _EDGE_CASE_VALUES.get(name, {}).items()
            )
            query = (
                f"SELECT * EXCLUDE (n) {f'REPLACE ({overrides})' if overrides else ''} "
                "FROM (SELECT *, row_number() OVER () AS n FROM original)"
            )
            if "row_no" not in schema and "line_no" not in schema:
                query = f"{query} UNION ALL {query} WHERE one_in(n, 8, 0)"
            connection.execute(f"COPY ({query}) TO '{target_dir}/{name}.parquet'")
    return str(target_dir)


def write_empty_dataset(source_dir: str, target_dir: Path) -> str:
    """Write a copy of the dataset with the same schemas and no rows."""
    for name in SCHEMAS:
        duckdb.execute(
            f"COPY (FROM '{source_dir}/{name}.parquet' WHERE false) TO '{target_dir}/{name}.parquet'"
        )
    return str(target_dir)
