"""Declarative extracts, configured in a job file instead of written in Python.

A job is a Spark SQL query over the source tables, with named parameters and a CSV output. It can also reference a
view of IDs read from the CSV outputs of other jobs. See ``job_files/`` for examples.
"""

from __future__ import annotations

import json
import logging
import posixpath
import re
import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from functools import partial
from graphlib import TopologicalSorter
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shopgraph.operators.frames import drop_existing, quoted, select_existing
from shopgraph.operators.skew import enable_skew_split
from shopgraph.session import run_concurrently
from shopgraph.sources.csv_files import select_distinct_ids, read_csv, write_csv
from shopgraph.sources.inputs import Inputs

try:
    import yaml
except ImportError:
    yaml = None

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IdSource:
    """An ID column in a CSV file. A job's sources are unioned into one view, named by the first source."""

    path: str
    column: str
    view: str
    view_column: str

    @classmethod
    def declared(cls, config: Mapping[str, Any]) -> IdSource:
        column = config["column"]
        return cls(
            config["path"],
            column,
            config.get("cte_name", "ids_cte"),
            config.get("cte_column", column),
        )


@dataclass(frozen=True)
class Job:
    """Configuration for a single extract job."""

    name: str
    output: str | None = None
    sql: str | None = None
    sql_file: Path | None = None
    params: Mapping[str, Any] = field(default_factory=dict)
    depends_on: Sequence[str] = ()
    id_sources: Sequence[IdSource] = ()
    drop_duplicate_rows: bool = False
    drop_columns: Sequence[str] = ()
    select_columns: Sequence[str] = ()

    @classmethod
    def declared(cls, config: Mapping[str, Any], base_dir: Path) -> Job:
        """Build a job from its job file entry. ``sql_file`` is resolved against ``base_dir``, the job file's directory."""
        settings = {key: value for key, value in config.items() if value}
        if "sql_file" in settings:
            settings["sql_file"] = base_dir / settings["sql_file"]
        sources = settings.pop("cte_from_csv", [])
        sources = [sources] if isinstance(sources, Mapping) else sources
        _validate_known_names(
            settings, [job_field.name for job_field in fields(cls)], "job settings"
        )
        return cls(
            **settings, id_sources=[IdSource.declared(source) for source in sources]
        )

    def query_text(self) -> str:
        """Return the inline SQL if set, otherwise the contents of ``sql_file``."""
        if not self.sql and not self.sql_file:
            raise ValueError("the job has no query")
        return self.sql or self.sql_file.read_text(encoding="utf-8")


@dataclass(frozen=True)
class JobResult:
    """The result of a job: the number of rows written, or an error message if it failed or was skipped."""

    job_name: str
    rows_written: int | None = None
    error: str | None = None


class ExtractsFailed(RuntimeError):
    """Raised when one or more jobs fail. ``outcomes`` holds the result of every job, including successful ones."""

    def __init__(self, errors: Sequence[str], outcomes: Sequence[JobResult]):
        super().__init__("; ".join(errors))
        self.outcomes = outcomes


def read_job_file(path: str | Path) -> dict[str, Job]:
    """The jobs of a TOML, JSON or YAML file by name. Repeated names, unknown dependencies and cycles are refused."""
    path = Path(path)
    parse = {".toml": tomllib.loads, ".json": json.loads}.get(
        path.suffix, yaml and yaml.safe_load
    )
    if parse is None:
        raise ValueError(
            "Job files in YAML need the PyYAML package; TOML and JSON need nothing"
        )
    job_configs = (parse(path.read_text(encoding="utf-8")) or {}).get("jobs")
    if not job_configs:
        raise ValueError(f"{path} declares no jobs")
    jobs = {config["name"]: Job.declared(config, path.parent) for config in job_configs}
    if len(jobs) < len(job_configs):
        raise ValueError(f"{path} uses a job name twice")
    _validate_known_names(
        [name for job in jobs.values() for name in job.depends_on], jobs, "dependencies"
    )
    TopologicalSorter({name: job.depends_on for name, job in jobs.items()}).prepare()
    return jobs


def select_jobs(
    jobs: Mapping[str, Job], names: Iterable[str], with_dependencies: bool = False
) -> dict[str, Job]:
    """Return the named jobs, optionally including their transitive dependencies."""
    selected = set(names)
    _validate_known_names(selected, jobs, "jobs")
    while with_dependencies and (
        missing := {dep for name in selected for dep in jobs[name].depends_on}
        - selected
    ):
        selected |= missing
    return {name: job for name, job in jobs.items() if name in selected}


def _validate_known_names(
    names: Iterable[str], known_names: Iterable[str], label: str
) -> None:
    if unknown := sorted(set(names) - set(known_names)):
        raise ValueError(f"Unknown {label}: {', '.join(unknown)}")


def run_sql(
    spark: SparkSession,
    sql: str,
    views: Mapping[str, DataFrame],
    params: Mapping[str, Any],
) -> DataFrame:
    """Run a query with ``views`` exposed as CTEs and ``params`` bound to ``:name`` parameter markers.

    The view names are scoped to this query, so they cannot collide with concurrent jobs or the session's own views.
    """
    query = sql.strip().rstrip(";")
    view_kwargs = {f"view_{i}": df for i, df in enumerate(views.values())}
    if views:
        ctes = ", ".join(
            f"{quoted(name)} AS (SELECT * FROM {{{placeholder}}})"
            for name, placeholder in zip(views, view_kwargs)
        )
        query = f"WITH {ctes} (\n{query.replace('{', '{{').replace('}', '}}')}\n)"
    return spark.sql(query, args=dict(params), **view_kwargs)


def resolve_path(path: str, output_folder: str) -> str:
    """Resolve a path from a job file. Relative paths are resolved against the output folder."""
    return (
        path
        if urlparse(path).scheme
        else posixpath.join(output_folder, posixpath.normpath(path))
    )


def build_job_dataframe(job: Job, tables: Inputs, output_folder: str) -> DataFrame:
    """Build a job's lazy DataFrame: its query, then optional deduplication, column drops and column selection."""
    sql = job.query_text()
    tokens = set(re.findall(r"\w+", sql.lower()))
    views = {name: tables[name] for name in tables.names if name.lower() in tokens}
    if job.id_sources:
        first_source = job.id_sources[0]
        id_inputs = [
            (
                read_csv(tables.spark, resolve_path(source.path, output_folder)),
                source.column,
            )
            for source in job.id_sources
        ]
        views[first_source.view] = enable_skew_split(
            select_distinct_ids(id_inputs, first_source.view_column),
            first_source.view_column,
        )
    df = run_sql(tables.spark, sql, views, job.params)
    if job.drop_duplicate_rows:
        df = df.distinct()
    df = drop_existing(df, job.drop_columns)
    return select_existing(df, job.select_columns) if job.select_columns else df


def run_jobs(
    jobs: Mapping[str, Job],
    tables: Inputs,
    output_folder: str,
    fail_on_empty: bool = False,
) -> list[JobResult]:
    """Run jobs in dependency order, executing independent jobs concurrently.

    When a job fails, only its downstream jobs are skipped, since they would otherwise read stale output.
    ``ExtractsFailed`` is raised at the end of the run. Dependencies not in ``jobs`` are assumed to have already run.
    """
    sorter = TopologicalSorter(
        {name: set(job.depends_on) & set(jobs) for name, job in jobs.items()}
    )
    sorter.prepare()
    finished: dict[str, JobResult] = {}
    while ready := sorter.get_ready():
        tasks = [
            partial(_try_run_job, jobs[name], tables, output_folder, finished)
            for name in ready
        ]
        finished.update(zip(ready, run_concurrently(tables.spark, *tasks)))
        sorter.done(*ready)

    results = [finished[name] for name in jobs]
    errors = [
        f"{result.job_name}: {result.error}" for result in results if result.error
    ]
    if fail_on_empty:
        errors += [
            f"{result.job_name}: the output is empty"
            for result in results
            if result.rows_written == 0
        ]
    if errors:
        raise ExtractsFailed(errors, results)
    return results


def _try_run_job(
    job: Job, tables: Inputs, output_folder: str, finished: Mapping[str, JobResult]
) -> JobResult:
    if failed_deps := [
        name for name in job.depends_on if name in finished and finished[name].error
    ]:
        return JobResult(
            job.name, error=f"skipped because {', '.join(failed_deps)} failed"
        )
    if not job.output:
        return JobResult(job.name, error="the job has no output")
    try:
        rows_written = write_csv(
            build_job_dataframe(job, tables, output_folder),
            resolve_path(job.output, output_folder),
        )
    except (PySparkException, Py4JJavaError, OSError, ValueError) as error:
        logger.exception("Extract %s failed", job.name)
        return JobResult(
            job.name, error=f"{type(error).__name__}: {error}".splitlines()[0]
        )
    logger.info("Extract %s wrote %d rows", job.name, rows_written)
    return JobResult(job.name, rows_written)
