"""Registry of named queries and the DuckDB reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from harvane.plans.analysis import queries as analysis
from harvane.plans.dependencies import queries as dependencies
from harvane.plans.history import queries as history
from harvane.plans.ingest import queries as ingest
from harvane.plans.maintenance import queries as maintenance
from harvane.plans.models import queries as models
from harvane.plans.reliability import queries as reliability
from harvane.plans.serving import queries as serving
from harvane.plans.traffic import queries as traffic
from harvane.streaming import queries as streaming

QUERY_MODULES = (
    ingest,
    analysis,
    serving,
    maintenance,
    history,
    reliability,
    traffic,
    dependencies,
    models,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}


def find_sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, both queries and shared CTEs, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def build_duckdb_sql(name: str) -> str:
    """Build a single DuckDB statement for `name`, reading views named after the input tables.

    A file declares the shared CTEs it depends on in a line such as `-- uses: outcomes, stored`.
    An entry like `runs=exported_runs` overrides a CTE with another file for the whole statement.
    """
    sql_files = find_sql_files()
    ctes: dict[str, str] = {}

    def load_with_dependencies(file_stem: str) -> str:
        sql = sql_files[file_stem].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for cte_name, _, override in (
                dependency.partition("=") for dependency in line.split(", ")
            ):
                if cte_name not in ctes:
                    ctes[cte_name] = load_with_dependencies(override or cte_name)
        return sql

    ctes["result"] = load_with_dependencies(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM result"
