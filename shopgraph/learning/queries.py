"""Jobs that train and evaluate the models on a directory of raw tables.

Each prediction job logs its test set metrics, and also writes them as JSON to ``report_path`` if given.
"""

from __future__ import annotations

import json
import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopgraph.graph.model import open_graph
from shopgraph.learning.forecast import Forecast
from shopgraph.learning.late_orders import forecast_late_orders
from shopgraph.learning.next_event import forecast_next_types
from shopgraph.learning.run_duration import forecast_run_durations
from shopgraph.learning.unusual_threads import rank_anomalous_threads
from shopgraph.sources import files
from shopgraph.sources.inputs import Inputs

logger = logging.getLogger(__name__)


def _report_and_get_predictions(
    forecast: Forecast, report_path: str | None
) -> DataFrame:
    report = json.dumps(forecast.quality)
    logger.info("Held-out quality: %s", report)
    if report_path:
        files.write_bytes(
            forecast.predictions.sparkSession, report_path, report.encode()
        )
    return forecast.predictions


def predict_next_event_type(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 12, 1),
    report_path: str | None = None,
) -> DataFrame:
    """Predict the type of each next event. Reports accuracy against a most-frequent-successor baseline."""
    return _report_and_get_predictions(
        forecast_next_types(open_graph(spark, data_dir), cutoff), report_path
    )


def predict_run_duration(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 12, 1),
    report_path: str | None = None,
) -> DataFrame:
    """Predict an operation's duration at check-in. Reports the error against a median baseline."""
    return _report_and_get_predictions(
        forecast_run_durations(open_graph(spark, data_dir), cutoff), report_path
    )


def predict_late_work_orders(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 11, 1),
    report_path: str | None = None,
) -> DataFrame:
    """Predict, at a work order's start, how likely it is to finish late. Reports the area under the ROC curve."""
    tables = Inputs.from_folder(
        spark, data_dir, "kanban_produceinstruction", "salesorder"
    )
    forecast = forecast_late_orders(
        tables["kanban_produceinstruction"], tables["salesorder"], cutoff
    )
    return _report_and_get_predictions(forecast, report_path)


def detect_unusual_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all threads by how anomalous their event order, wait times and quantities are."""
    return rank_anomalous_threads(open_graph(spark, data_dir))
