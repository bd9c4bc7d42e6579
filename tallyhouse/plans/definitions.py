"""Reference SQL (DuckDB dialect) used to validate query results.

A ``<name>.sql`` file declares its dependencies with ``-- needs: a, b``. It can filter a source
table for itself and all its dependencies with ``-- <table> where: <condition>``. Two name prefixes
run a statement against different input: ``follow_up_`` uses only the follow-up delivery, and
``merged_`` uses the star schema after both deliveries are loaded.
"""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path

from tallyhouse.sources.delivery import SOURCE_SCHEMAS

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_TABLE_SUBSTITUTIONS = {
    "follow_up_": {f"{source}_raw": f"{source}_update" for source in SOURCE_SCHEMAS},
    "merged_": {
        "dim_election": "extend_dim_election",
        "dim_station": "extend_dim_station",
        "dim_candidate": "extend_dim_candidate",
        "dim_offence": "upsert_dim_offence",
        "dim_segment": "extend_dim_segment",
        **{f"fact_{source}": f"upsert_fact_{source}" for source in SOURCE_SCHEMAS},
        "rank_candidates": "recounted_ranking",
    },
}


def _parse_dependencies(statement: str) -> list[str]:
    return re.findall(
        r"\w+", " ".join(re.findall(r"^-- needs:(.*)", statement, re.MULTILINE))
    )


def _load_statement(name: str) -> str:
    prefix = next(
        (prefix for prefix in _TABLE_SUBSTITUTIONS if name.startswith(prefix)), None
    )
    if prefix is None:
        return SQL_FILES[name].read_text(encoding="utf-8")
    statement = _load_statement(name.removeprefix(prefix))
    replacements = {
        dep: prefix + dep for dep in _parse_dependencies(statement)
    } | _TABLE_SUBSTITUTIONS[prefix]
    return re.sub(
        r"'?\w+", lambda match: replacements.get(match[0], match[0]), statement
    )


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs so that it reads only source tables."""
    conditions = defaultdict(list)
    for table, condition in re.findall(
        r"^-- (\w+) where:(.*)", statement, re.MULTILINE
    ):
        conditions[table].append(condition)
    ctes = {
        table: f"SELECT * FROM {table} WHERE{' AND'.join(predicates)}"
        for table, predicates in conditions.items()
    }

    def collect_dependencies(sql: str) -> None:
        for name in _parse_dependencies(sql):
            if name not in ctes:
                collect_dependencies(dependency_sql := _load_statement(name))
                ctes[name] = dependency_sql

    collect_dependencies(statement)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if ctes else statement


def load_definition(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined."""
    return inline_dependencies(_load_statement(name))
