"""Read and parse saved search API responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantgraph.functions.json import (
    parse_json_document,
    json_elements,
    json_fields,
    json_value,
)
from grantgraph.functions.variants import (
    has_sentinel,
    unpack_variant,
    parse_variant_with_sentinel,
    extract_typed_fields,
)
from grantgraph.operators.lineage import store
from grantgraph.operators.skew import ensure_parallelism
from grantgraph.schemas import PROJECT_RESULT, PUBLICATION_RESULT, build_struct
from grantgraph.sources.folders import new_scratch_folder
from grantgraph.sources.tables import write_split_tables

PROJECT_ENDPOINT = "projects/search"
PUBLICATION_ENDPOINT = "publications/search"
RESULT_SCHEMAS = {
    PROJECT_ENDPOINT: PROJECT_RESULT,
    PUBLICATION_ENDPOINT: PUBLICATION_RESULT,
}
RESULT_LINEAGE_COLUMNS = ("call_id", "called_at", "endpoint", "position")

_CALL_COLUMNS = RESULT_LINEAGE_COLUMNS[:-1]
_SUCCESS_BODY_EXPR = "if(http_status < 400, body, NULL)"
_TABLES = ("project_results", "other_answers")
_TABLE_NAME_EXPR = f"if(endpoint = '{PROJECT_ENDPOINT}' AND position IS NOT NULL, '{_TABLES[0]}', '{_TABLES[1]}')"


def read_response_folder(spark: SparkSession, folder: str, endpoint: str) -> DataFrame:
    """Read each JSON response file in a folder as one call to ``endpoint``, using its path hash as ``call_id``."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.json")
        .load(folder)
    )
    return files.select(
        F.xxhash64("path").alias("call_id"),
        F.col("modificationTime").alias("called_at"),
        F.lit(endpoint).alias("endpoint"),
        F.lit(200).alias("http_status"),
        F.col("content").cast("string").alias("body"),
    )


@dataclass(frozen=True)
class Responses:
    """The ``results`` of successful calls, with a zero-based ``position``, and ``failed`` calls, with a ``reason``."""

    results: DataFrame
    failed: DataFrame

    def of_endpoint(self, endpoint: str) -> DataFrame:
        """Return one endpoint's results, selecting the lineage columns and the fields in its schema."""
        return self.results.filter(F.col("endpoint") == endpoint).select(
            *RESULT_LINEAGE_COLUMNS, *RESULT_SCHEMAS[endpoint].names
        )


def read_responses(calls: DataFrame, folder: str | None = None) -> Responses:
    """Parse each completed call once and write its results using the merged schema of all endpoints.

    Missing, null or unparseable fields become null. For duplicate keys, the last value is used. Project results, the
    bulk of the data, are written directly to ``project_results`` in a new ``folder``; the rest go to ``other_answers``.
    """
    spark, folder, fallback_metrics = (
        calls.sparkSession,
        folder or new_scratch_folder(calls.sparkSession, "answers"),
        Observation(),
    )
    schema = build_struct(
        **{
            field.name: field.dataType
            for fields in RESULT_SCHEMAS.values()
            for field in fields
        }
    )
    failed_call_expr = f"if(failure IS NULL, NULL, struct({', '.join(calls.columns)}, failure AS reason)) AS failed"
    parsed = (
        parse_completed_calls(ensure_parallelism(calls, "call_id"))
        .selectExpr(*_CALL_COLUMNS, "results", "marked_results", failed_call_expr)
        .selectExpr(
            *_CALL_COLUMNS,
            "marked_results",
            "failed",
            "posexplode_outer(results) AS (position, result)",
        )
        .withColumn("fields", F.expr(unpack_variant("result", schema)))
        .selectExpr(
            *RESULT_LINEAGE_COLUMNS,
            *extract_typed_fields("result", "fields", schema),
            "failed",
            "marked_results",
        )
    )
    routed = parsed.observe(
        fallback_metrics, F.expr("count(marked_results) AS n")
    ).selectExpr("*", f"{_TABLE_NAME_EXPR} AS table_name")
    write_split_tables(routed, folder, _TABLES)

    def read_tables(*names: str) -> DataFrame:
        return spark.read.schema(parsed.schema).parquet(
            *(f"{folder}/{name}" for name in names)
        )

    if fallback_metrics.get["n"]:
        fallback_results = store(_marked_result_rows(read_tables(_TABLES[1]), schema))
        for name in _TABLES:
            fallback_results.filter(f"{_TABLE_NAME_EXPR} = '{name}'").write.parquet(
                f"{folder}/{name}", mode="append"
            )
    results = (
        read_tables(*_TABLES)
        .filter("position IS NOT NULL")
        .select(*RESULT_LINEAGE_COLUMNS, *schema.names)
    )
    return Responses(
        results, read_tables(_TABLES[1]).filter("failed IS NOT NULL").select("failed.*")
    )


def parse_completed_calls(calls: DataFrame) -> DataFrame:
    """Parse completed calls, setting ``n_results`` for successful calls and ``failure`` for the rest.

    The ``results`` are VARIANT values. Bodies rejected by the VARIANT parser fall back to ``functions.json``. If that
    succeeds, their results are returned in ``marked_results`` instead.
    """
    parsed = calls.filter("http_status IS NOT NULL").withColumn(
        "sealed", F.expr(parse_variant_with_sentinel(_SUCCESS_BODY_EXPR))
    )
    parsed = parsed.withColumn("is_parsed", F.expr(has_sentinel("sealed"))).withColumns(
        {
            "results": F.expr(
                "if(is_parsed, try_variant_get(sealed, '$[0].results', 'array<variant>'), NULL)"
            ),
            "document": parse_json_document(
                F.expr(f"if(is_parsed, NULL, {_SUCCESS_BODY_EXPR})")
            ),
        }
    )
    fallback_results = json_elements(
        json_fields(F.col("document"), ["results"])["results"]
    )
    failure_expr = """CASE WHEN http_status >= 400 THEN 'http_error'
                      WHEN NOT is_parsed AND document IS NULL THEN 'incomplete_json'
                      WHEN results IS NULL AND marked_results IS NULL THEN 'no_results' END AS failure"""
    n_results_expr = (
        "coalesce(array_size(results), array_size(marked_results)) AS n_results"
    )
    completed_calls = parsed.withColumn("marked_results", fallback_results)
    return completed_calls.selectExpr(
        *calls.columns, "results", "marked_results", n_results_expr, failure_expr
    )


def _marked_result_rows(completed_calls: DataFrame, schema: StructType) -> DataFrame:
    exploded = completed_calls.select(
        *_CALL_COLUMNS, F.posexplode("marked_results").alias("position", "result")
    )
    raw_results = exploded.withColumn(
        "result", json_fields(F.col("result"), schema.names)
    )
    fields = [
        json_value(F.col(f"result.{field.name}"), field.dataType).alias(field.name)
        for field in schema
    ]
    return raw_results.select(*RESULT_LINEAGE_COLUMNS, *fields)
