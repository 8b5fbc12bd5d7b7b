"""Named, parameterised queries: stored SQL called by name with typed arguments.

Each query is SQL text with named parameter markers (``:status``). Arguments
are checked against the declared Python types and bound by Spark as
literals, never pasted into the text, so a value cannot change the query.
The input table is passed as a DataFrame and referenced as ``{fact}``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class NamedQuery:
    text: str
    params: dict[str, type]


NAMED_QUERIES: dict[str, NamedQuery] = {
    "activities_by_status": NamedQuery(
        text="""
            SELECT activity_id, employee_id, project_id, status, hours_worked
            FROM {fact}
            WHERE status = :status
        """,
        params={"status": str},
    ),
    "project_avg_hours": NamedQuery(
        text="""
            SELECT project_id, AVG(hours_worked) AS avg_hours
            FROM {fact}
            WHERE project_id = :project_id AND overtime = :overtime
            GROUP BY project_id
        """,
        params={"project_id": int, "overtime": bool},
    ),
}


def register_named_query(name: str, text: str, params: dict[str, type]) -> None:
    """Define or replace a named query."""
    NAMED_QUERIES[name] = NamedQuery(text=text, params=dict(params))


def call_named_query(spark: SparkSession, name: str, *, fact: DataFrame, **args) -> DataFrame:
    """Run the named query over ``fact`` with the named arguments."""
    query = NAMED_QUERIES[name]
    missing = set(query.params) - set(args)
    unknown = set(args) - set(query.params)
    if missing or unknown:
        raise TypeError(f"{name}: missing {sorted(missing)}, unknown {sorted(unknown)}")
    for key, expected in query.params.items():
        value = args[key]
        if expected is int and isinstance(value, bool) or not isinstance(value, expected):
            raise TypeError(f"{name}: parameter {key} must be {expected.__name__}, got {type(value).__name__}")
    return spark.sql(query.text, args=args, fact=fact)
