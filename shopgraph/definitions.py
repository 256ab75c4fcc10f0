"""Reference SQL definitions of each job's result.

In each package, ``sql/<job>.sql`` defines the job's result over the raw tables. The queries use the DuckDB dialect and
are not written to scale. The tests compare every job's output with its definition. ``graph/sql/terms.sql`` defines
shared CTEs such as ``accepted``, ``nodes`` and ``links``, and ``@name(text)`` expands to one of the macros below.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_SQL_MACROS = {
    "strip": r"nullif(regexp_replace($, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g'), '')",
    "digits": r"regexp_extract(@strip($), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z')",
    "number": "IF(isfinite(try_cast(@digits($) AS DOUBLE)), try_cast(@digits($) AS DOUBLE), NULL)",
    "integer": "try_cast(trunc(@number($)) AS BIGINT)",
    "time": rf"try_cast(regexp_extract(@strip($), '^{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-5]\d\z') AS TIMESTAMP)",
    "date": rf"try_cast(regexp_extract(@strip($), '^({_DATE_PATTERN})( {_HOUR_MINUTE_PATTERN}:[0-5]\d)?\z', 1) AS DATE)",
}
_MACRO_CALL_PATTERN = re.compile(r"@(\w+)\(([^()]*)\)")


def expand_macros(query: str) -> str:
    """Return the query as a single statement, with the shared CTEs prepended and all macros expanded."""
    shared_ctes = (_PACKAGE_DIR / "graph" / "sql" / "terms.sql").read_text(
        encoding="utf-8"
    )
    statement = f"{shared_ctes}\nSELECT * FROM (\n{query}\n)"
    num_replacements = 1
    while num_replacements:
        statement, num_replacements = _MACRO_CALL_PATTERN.subn(
            lambda match: _SQL_MACROS[match[1]].replace("$", match[2]), statement
        )
    return statement


def find_definition_files() -> dict[str, Path]:
    """Map each job name to its SQL definition file."""
    return {
        path.stem: path
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
        if path.stem != "terms"
    }


def load_job_sql(job_name: str) -> str:
    """Load a job's reference SQL statement, replacing each ``{other_job}`` placeholder with that job's query."""

    def load_query(name: str) -> str:
        sql = find_definition_files()[name].read_text(encoding="utf-8")
        return re.sub(
            r"\{([a-z_]+)\}", lambda match: f"(\n{load_query(match[1])})", sql
        )

    return expand_macros(load_query(job_name))
