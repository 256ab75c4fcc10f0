"""Common result type for the forecasting models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Forecast:
    """Test set predictions and their evaluation metrics. A metric is ``None`` if it cannot be computed."""

    predictions: DataFrame
    quality: dict[str, float | None]
