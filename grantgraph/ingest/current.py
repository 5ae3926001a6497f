"""Select the current records from the export tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantgraph.functions.parsing import parse_as
from grantgraph.operators.ranking import last_rows
from grantgraph.schemas import PROJECT_SCHEMA, STRING

# The 19 project columns that are published as attributes.
PROJECT_ATTRIBUTES = tuple(
    sorted(
        set(PROJECT_SCHEMA.names) - {"application_id", "application_type", "org_state"}
    )
)


def current_projects(projects: DataFrame) -> DataFrame:
    """Return the latest row for each application by ``file_year``, breaking ties by highest ``load_order``."""
    return last_rows(
        projects.filter("application_id IS NOT NULL"),
        ["application_id"],
        ["file_year", "load_order"],
    )


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows with the maximum ``snapshot_epoch``."""
    return snapshots.filter(
        F.col("snapshot_epoch") == snapshots.select(F.max("snapshot_epoch")).scalar()
    )


def with_load_order(records: DataFrame) -> DataFrame:
    """Add a deterministic ``load_order`` to export records, independent of file listing order."""
    version_col = "file_year" if "file_year" in records.columns else "snapshot_epoch"
    return records.withColumn(
        "load_order", F.struct(version_col, "file_path", "line_no")
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Select the columns of ``schema``, followed by ``passthrough_cols``.

    String columns are parsed strictly, other types are cast, and missing columns are filled with null.
    """
    columns = []
    for field in schema:
        if field.name not in df.columns:
            column = F.lit(None).cast(field.dataType)
        elif df.schema[field.name].dataType == STRING:
            column = parse_as(df[field.name], field.dataType)
        else:
            column = df[field.name].cast(field.dataType)
        columns.append(column.alias(field.name))
    return df.select(*columns, *passthrough_cols)


def select_project_attributes(projects: DataFrame) -> DataFrame:
    """Select the application id and the typed project attributes."""
    return conform_to_schema(projects, PROJECT_SCHEMA).select(
        "application_id", *PROJECT_ATTRIBUTES
    )
