"""Registry of jobs by name: every public function in a ``queries`` module that takes ``spark`` and ``data_dir``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shopgraph.analytics import queries as analytics
from shopgraph.extracts import queries as extracts
from shopgraph.graph import queries as graph
from shopgraph.learning import queries as learning
from shopgraph.plans import queries as plans
from shopgraph.quality import queries as quality
from shopgraph.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (extracts, graph, plans, analytics, quality, streaming, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
