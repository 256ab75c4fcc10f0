"""Master data: parts, processes and work centers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgraph.functions.text import decoded, trimmed_or_null

# Part type codes used by the planning database, and the default unit of measure for parts without one.
PART_TYPES = {"P": "Buy", "M": "Make", "S": "OutSource", "X": "Virtual"}
DEFAULT_UNIT = "EA"


def unit_or_default(unit_col: str) -> Column:
    """Return the trimmed unit of measure, defaulting to ``EA`` (each) when it is null or blank."""
    return F.coalesce(trimmed_or_null(unit_col), F.lit(DEFAULT_UNIT))


def parts(material: DataFrame) -> DataFrame:
    """Clean and deduplicate the material master. A part with conflicting rows appears more than once."""
    cleaned = material.filter("part_no IS NOT NULL").select(
        F.trim("part_no").alias("part_id"),
        trimmed_or_null("part_name").alias("part_name"),
        decoded("part_type", PART_TYPES).alias("part_type"),
        trimmed_or_null("part_spec").alias("part_spec"),
        unit_or_default("produce_unit").alias("uom"),
    )
    return cleaned.distinct()


def get_processes(mfg_process: DataFrame) -> DataFrame:
    """Return the process master. The source has no outsourcing flag, so ``is_outsourced`` is always ``'N'``."""
    return mfg_process.selectExpr(
        "process_id",
        "process_name AS name",
        "'N' AS is_outsourced",
        "create_datetime",
        "update_datetime",
    )


def get_work_centers(workcenter: DataFrame) -> DataFrame:
    """Return the work center master, with an empty status column for planners to fill in."""
    return workcenter.selectExpr(
        "work_center_id",
        "work_center_name",
        "region_code",
        "calendar_id",
        "'' AS work_center_status",
    )
