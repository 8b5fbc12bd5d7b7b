"""Repairing the lake's facts and bringing older month folders to the declared layout."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workledger import schemas
from workledger.functions.dates import date_from_key
from workledger.operators.joins import join_dimension
from workledger.plans.mart import official_label
from workledger.sources.storage import list_names, scratch_path, write_partitioned
from workledger.sources.tables import Tables


def _folded(text: Column | str) -> Column:
    return F.lower(F.trim(text))


def clean_facts(fact: DataFrame, dim_project: DataFrame) -> DataFrame:
    """Lake facts with repaired project keys, official labels and the month of their own date.

    The project is found by its id, or else by its code if only one project
    has it; without one both columns stay as they are. Labels come from
    ``activity_type`` or else ``time_type``, and are NULL if neither fits.
    Codes and labels are compared without case and surrounding spaces.
    Cleaning the result again changes nothing.
    """
    projects = dim_project.filter(F.col("project_id").isNotNull())
    by_id = projects.select("project_id", F.col("project_code").alias("_code"), F.lit(True).alias("_found"))
    by_code = projects.groupBy(_folded("project_code").alias("_folded")).agg(
        F.count("*").alias("_n"), F.min("project_id").alias("_other_id"), F.min("project_code").alias("_other_code")
    )
    by_code = by_code.filter((F.col("_n") == 1) & F.col("_folded").isNotNull()).drop("_n")
    rows = join_dimension(fact, by_id, "project_id", "left").withColumn("_folded", F.when(F.col("_found").isNull(), _folded("project_code")))
    rows = join_dimension(rows, by_code, "_folded", "left")
    label = F.coalesce(*[official_label(c, schemas.ACTIVITY_TYPE_LABELS) for c in ("activity_type", "time_type")])
    day = date_from_key("date_id")
    repaired = {
        "project_id": F.coalesce("_other_id", "project_id"),
        "project_code": F.when(F.col("_found"), F.col("_code")).when(F.col("_other_id").isNotNull(), F.col("_other_code")).otherwise(F.col("project_code")),
        "activity_type": label,
        "time_type": F.upper(label),
        "year": F.coalesce(F.year(day), "year"),
        "month": F.coalesce(F.month(day), "month"),
    }
    return rows.withColumns(repaired).select(*schemas.LAKE_FACT.names)


def clean_lake_facts(fact: DataFrame, dim_project: DataFrame, dest: str, *, sources: list[str]) -> DataFrame:
    """Write the cleaned facts in folders of their own months; ``dest`` must not overlap the sources."""
    write_partitioned(clean_facts(fact, dim_project), dest, ["year", "month"], sources=sources)
    return fact.sparkSession.read.schema(schemas.LAKE_FACT).parquet(dest).select(*schemas.LAKE_FACT.names)


#: Names that earlier loads gave to declared columns.
FORMER_NAMES = {"hours_worked": ("hours",)}


def _declared(rows: DataFrame, former: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """``rows`` in the declared layout: former names resolved, types cast, absent columns NULL, others dropped."""

    def column(field: T.StructField) -> Column:
        held = next((name for name in (field.name, *former.get(field.name, ())) if name in rows.columns), None)
        if held is None:
            return F.lit(None).cast(field.dataType).alias(field.name)
        if isinstance(rows.schema[held].dataType, T.StringType) and not isinstance(field.dataType, T.StringType):
            # Text that is no number fails the job, whatever the session's casting rules.
            value, kind = F.col(held), field.dataType.simpleString()
            bad = F.raise_error(F.concat(F.lit(f"{held} is no {kind}: "), value)).cast(field.dataType)
            whole = value.rlike(r"^\s*[-+]?[0-9]+\s*$") if isinstance(field.dataType, T.IntegralType) else F.lit(True)
            cast = F.when(whole, value.try_cast(field.dataType))
            return F.when(value.isNotNull(), F.coalesce(cast, bad)).alias(field.name)
        return F.col(held).cast(field.dataType).alias(field.name)

    return rows.select(*[column(field) for field in schemas.LAKE_FACT])


def unify_lake_layouts(
    spark: SparkSession, source: str, dest: str, *, former_names: Mapping[str, tuple[str, ...]] = FORMER_NAMES
) -> DataFrame:
    """Write the month folders of ``source``, whatever their layouts, as one dataset in the declared layout.

    Each folder's own schema is read from its files, and folders with the same
    one are read together. The number of folders is bounded by the months.
    """
    alike: dict[str, list[str]] = {}
    for year in (name for name in list_names(spark, source) if name.startswith("year=")):
        for month in (name for name in list_names(spark, f"{source}/{year}") if name.startswith("month=")):
            folder = f"{source}/{year}/{month}"
            alike.setdefault(spark.read.parquet(folder).schema.json(), []).append(folder)
    parts = [_declared(spark.read.option("basePath", source).parquet(*folders), former_names) for folders in alike.values()]
    rows = functools.reduce(lambda a, b: a.unionByName(b), parts) if parts else spark.createDataFrame([], schemas.LAKE_FACT)
    write_partitioned(rows, dest, ["year", "month"], sources=[source])
    return spark.read.schema(schemas.LAKE_FACT).parquet(dest).select(*schemas.LAKE_FACT.names)


def clean_lake_facts_job(spark: SparkSession, root: str, dest=None) -> DataFrame:
    t = Tables(spark, root)
    return clean_lake_facts(
        t("hr_fact_table"), t("dim_project"), dest or scratch_path(spark, "clean_facts"),
        sources=[t.path("hr_fact_table"), t.path("dim_project")],
    )


def _label_sql(column: str) -> str:
    return f"CASE lower(trim({column})) " + " ".join(f"WHEN '{x.lower()}' THEN '{x}'" for x in schemas.ACTIVITY_TYPE_LABELS) + " END"


CLEAN_LAKE_FACTS_SQL = f"""
WITH codes AS (
  SELECT lower(trim(project_code)) AS folded, MIN(project_id) AS project_id, MIN(project_code) AS project_code
  FROM dim_project WHERE project_code IS NOT NULL GROUP BY 1 HAVING COUNT(*) = 1),
f AS (
  SELECT *, COALESCE({_label_sql("activity_type")}, {_label_sql("time_type")}) AS label,
         CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM hr_fact_table)
SELECT f.employee_id, f.date_id, f.hours_worked,
       CASE WHEN p.project_id IS NOT NULL THEN p.project_code WHEN c.project_id IS NOT NULL THEN c.project_code ELSE f.project_code END AS project_code,
       f.label AS activity_type, COALESCE(p.project_id, c.project_id, f.project_id) AS project_id, f.department_id,
       upper(f.label) AS time_type, CAST(COALESCE(year(f.day), f.year) AS INTEGER) AS year, CAST(COALESCE(month(f.day), f.month) AS INTEGER) AS month
FROM f LEFT JOIN dim_project p ON p.project_id = f.project_id
LEFT JOIN codes c ON p.project_id IS NULL AND c.folded = lower(trim(f.project_code))
"""
