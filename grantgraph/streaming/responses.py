"""Streaming jobs that process search API calls and their responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.functions.parsing import utc_date
from grantgraph.ingest.current import conform_to_schema
from grantgraph.schemas import (
    INT,
    LONG,
    PROJECT_RESULT,
    PROJECT_SEARCH_ONLY,
    TABLE_SCHEMAS,
    STRING,
    TIMESTAMP,
    build_struct,
)
from grantgraph.session import run_concurrently
from grantgraph.sources.batch_tables import AppendOnlyTable, UpsertTable
from grantgraph.sources.responses import (
    PROJECT_ENDPOINT,
    parse_completed_calls,
    read_responses,
)
from grantgraph.streaming.jobs import StreamJob

_HEALTH_COUNT_COLUMNS = ("n_calls", "n_failed", "n_empty", "n_records")
_HEALTH_SCHEMA = "call_day DATE, endpoint STRING, " + ", ".join(
    f"{name} BIGINT" for name in _HEALTH_COUNT_COLUMNS
)
# Lineage columns identifying the source of a record's values, in order of precedence. Null for the initial records.
_LINEAGE_SCHEMA = build_struct(called_at=TIMESTAMP, call_id=LONG, position=INT)


class ExtractionHealth(StreamJob):
    """Counts completed calls, failures, empty pages and fetched records by UTC day and endpoint."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.days = UpsertTable(
            spark, f"{root}/days", _HEALTH_SCHEMA, _sum_daily_counts
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        calls = parse_completed_calls(batch).withColumns(
            {"call_day": utc_date("called_at"), "n": F.col("n_results")}
        )
        count_exprs = (
            "1 AS n_calls",
            "int(n IS NULL) n_failed",
            "int(n <=> 0) n_empty",
            "coalesce(n, 0) n_records",
        )
        self.days.add(calls.selectExpr("call_day", "endpoint", *count_exprs), batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class SearchRecordUpserts(StreamJob):
    """Upserts project search results into ``records``, seeded from ``initial``, and appends failed calls to ``failed``.

    The latest result overwrites a record, except for the fields that responses never include.
    """

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame):
        super().__init__(spark, root)
        schema = build_struct(TABLE_SCHEMAS["project_records"], _LINEAGE_SCHEMA)
        self.records = UpsertTable(
            spark, f"{root}/records", schema, _merge_latest_records
        )
        self.failed = AppendOnlyTable(
            spark,
            f"{root}/failed",
            build_struct(TABLE_SCHEMAS["search_calls"], reason=STRING),
        )
        self.records.add_merged(initial, -1)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        responses = read_responses(batch.filter(F.col("endpoint") == PROJECT_ENDPOINT))
        results = responses.of_endpoint(PROJECT_ENDPOINT).filter("appl_id IS NOT NULL")
        writes = [
            (self.records, conform_to_schema(results, self.records.schema)),
            (self.failed, responses.failed),
        ]
        run_concurrently(
            self.spark, (partial(table.add, df, batch_id) for table, df in writes)
        )

    def result(self) -> DataFrame:
        """Return all records, each with the ID of the call that last updated it as ``last_call_id``."""
        return self.records.read().selectExpr(
            *TABLE_SCHEMAS["project_records"].names, "call_id AS last_call_id"
        )


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("call_day", "endpoint").agg(
        *(F.sum(name).alias(name) for name in _HEALTH_COUNT_COLUMNS)
    )


def _merge_latest_records(records: DataFrame) -> DataFrame:
    payload = F.struct(
        *(name for name in PROJECT_RESULT.names if name != "appl_id"),
        *_LINEAGE_SCHEMA.names,
    )
    merged = records.groupBy("appl_id").agg(
        F.max_by(payload, F.struct(*_LINEAGE_SCHEMA.names)).alias("newest"),
        *(F.max(name).alias(name) for name in PROJECT_SEARCH_ONLY.names),
    )
    return merged.select("appl_id", "newest.*", *PROJECT_SEARCH_ONLY.names)
