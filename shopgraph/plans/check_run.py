"""Data quality checks to run after a load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopgraph.graph.model import Graph
from shopgraph.operators.frames import names_frame, union_all
from shopgraph.quality import graph_checks
from shopgraph.session import run_concurrently

CHECKS = {
    "check_bom_links": graph_checks.unlinked_components,
    "check_event_links": graph_checks.unlinked_events,
    "check_event_types": graph_checks.undeclared_events,
    "check_guards": graph_checks.broken_guards,
    "check_missing_successors": graph_checks.missing_successors,
    "check_time_regressions": graph_checks.time_regressions,
    "check_attrs": graph_checks.attr_problems,
}
# Checks that evaluate rule guards and therefore need the same attributes.
_GUARD_CHECKS = ("check_guards", "check_missing_successors")

# The inputs that the findings depend on.
CHECKED_INPUTS = (
    "material",
    "bom",
    "event_types",
    "trigger_rules",
    "shop_events",
    "node_rows",
)


def run_checks(graph: Graph, output_folder: str) -> DataFrame:
    """Overwrite one Parquet table of findings per check and return the finding counts. The graph is not modified."""
    guard_context = graph_checks.GuardContext.of(graph).saved()
    checks = CHECKS | {
        name: partial(CHECKS[name], guards=guard_context) for name in _GUARD_CHECKS
    }

    def run_check(name: str) -> DataFrame:
        observation = Observation()
        findings = checks[name](graph).observe(observation, F.count("*").alias("rows"))
        findings.write.parquet(f"{output_folder}/{name}", mode="overwrite")
        finding_count = F.lit(observation.get["rows"]).cast("bigint")
        return names_frame(graph.spark, "check_name", [name]).withColumn(
            "finding_count", finding_count
        )

    counts = run_concurrently(
        graph.spark, *[partial(run_check, name) for name in checks]
    )
    return (
        union_all(counts).coalesce(1).withColumn("passed", F.col("finding_count") == 0)
    )
