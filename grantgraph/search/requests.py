"""Process a table of pending search requests in bulk, using joins instead of one scan per search.

Each search probes an inverted index on its most selective criterion, the *lead*. Records with the same values in the
lead field and all less selective fields form a *cell*, which a search matches entirely or not at all. The total is
therefore a sum of cell sizes, and a page needs only the top records of each cell. Even when a search matches a third
of the table, its cost is bounded by its page depth, regardless of how many such searches are pending.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.functions.json import parse_json_document, json_fields, json_keys
from grantgraph.operators.lineage import store, store_with_metrics
from grantgraph.operators.ranking import top_rows
from grantgraph.operators.skew import skew_join, ensure_parallelism
from grantgraph.search.paging import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE
from grantgraph.sources.responses import PROJECT_ENDPOINT, PUBLICATION_ENDPOINT
from grantgraph.sources.tables import publish_tables

# Number of records per block when fetching the top records of a cell.
_BLOCK_SIZE = 16


@dataclass(frozen=True)
class ListField:
    """A list criterion's ``name``, the SQL type of its values (``kind``), and the record ``field`` it filters on."""

    name: str
    kind: str
    field: str
    is_array: bool = False


@dataclass(frozen=True)
class Endpoint:
    """An API path, its supported criteria (most selective first), and its result columns in sort order."""

    path: str
    criteria: tuple[ListField, ...]
    answer: tuple[str, ...]


PROJECTS = Endpoint(
    PROJECT_ENDPOINT,
    (
        ListField("appl_ids", "BIGINT", "appl_id"),
        ListField("project_nums", "STRING", "project_num"),
        ListField(
            "pi_profile_ids",
            "BIGINT",
            "principal_investigators.profile_id",
            is_array=True,
        ),
        ListField("fiscal_years", "BIGINT", "bigint(fiscal_year)"),
        ListField("activity_codes", "STRING", "activity_code"),
    ),
    ("appl_id",),
)
PUBLICATIONS = Endpoint(
    PUBLICATION_ENDPOINT,
    (
        ListField("pmids", "BIGINT", "pmid"),
        ListField("application_ids", "BIGINT", "appl_id"),
        ListField("core_proj_nums", "STRING", "core_project_num"),
    ),
    ("appl_id", "pmid", "core_project_num"),
)


def process_pending_calls(
    calls: DataFrame, records: DataFrame, endpoint: Endpoint, output_dir: str
) -> DataFrame:
    """Execute an endpoint's pending calls and publish the invalid ones as ``rejected``."""
    requests, metrics = store_with_metrics(
        read_requests(calls, endpoint),
        depth="max(if(reason IS NULL, try_add(offset, limit), NULL))",
    )
    rejected = requests.filter("reason IS NOT NULL").select(
        "call_id", "reason", "payload"
    )
    publish_tables(calls.sparkSession, output_dir, {"rejected": rejected})
    return execute_requests(
        requests.filter("reason IS NULL"), records, endpoint, metrics["depth"] or 1
    )


def read_requests(calls: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse pending calls into ``criteria``, ``offset`` and ``limit``, with a rejection ``reason`` if invalid."""
    criteria_ddl = ", ".join(
        f"{criterion.name}: ARRAY<{criterion.kind}>" for criterion in endpoint.criteria
    )
    schema = f"criteria STRUCT<{criteria_ddl}>, offset BIGINT, limit BIGINT, unreadable STRING"
    pending = calls.filter(F.col("endpoint") == endpoint.path).filter(
        "http_status IS NULL"
    )
    parsed = pending.select(
        "call_id",
        "payload",
        F.from_json(
            "payload", schema, {"columnNameOfCorruptRecord": "unreadable"}
        ).alias("request"),
        json_fields(parse_json_document("payload"), ["criteria"]).alias("document"),
    ).withColumn("named", json_keys(F.col("document.criteria")))
    allowed_names = ", ".join(f"'{criterion.name}'" for criterion in endpoint.criteria)
    return parsed.selectExpr(
        "call_id",
        "payload",
        "request.criteria",
        "coalesce(request.offset, 0) AS offset",
        f"coalesce(request.limit, {DEFAULT_PAGE_SIZE}) AS limit",
        f"""CASE WHEN document IS NULL OR request.unreadable IS NOT NULL THEN 'malformed_payload'
                 WHEN size(array_except(named, array({allowed_names}))) > 0 THEN 'unknown_criterion'
                 WHEN request.offset < 0 THEN 'negative_offset'
                 WHEN request.limit NOT BETWEEN 1 AND {MAX_PAGE_SIZE} THEN 'limit_out_of_range' END AS reason""",
    )


def execute_requests(
    requests: DataFrame, records: DataFrame, endpoint: Endpoint, depth: int
) -> DataFrame:
    """Return each request's page: ``call_id``, ``position``, the result columns and the ``total`` match count.

    ``depth`` is the maximum of offset plus limit across the requests.
    """
    probes = _build_request_probes(requests, endpoint)
    lookup_keys = probes.select("lookup").distinct()
    index_df = store(
        skew_join(
            _build_inverted_index(records, endpoint), lookup_keys, "lookup", "left_semi"
        )
    )

    residual_filter = " AND ".join(
        f"(wanted.{criterion.name} IS NULL OR arrays_overlap(wanted.{criterion.name}, cell.{criterion.name}))"
        for criterion in endpoint.criteria
    )
    # A cell with several values in the lead field joins once per value, so deduplicate to avoid double counting.
    matched_cells = (
        skew_join(index_df.groupBy("lookup", "cell").count(), probes, "lookup")
        .filter(residual_filter)
        .groupBy("call_id", "offset", "limit", "cell", "count")
        .agg(F.min("lookup").alias("lookup"))
    )
    totals = matched_cells.groupBy("call_id").agg(F.sum("count").alias("total"))

    rows_needed = "least(count, try_add(offset, limit))"
    blocks = matched_cells.selectExpr(
        "*", f"explode(sequence(0L, ({rows_needed} - 1) DIV {_BLOCK_SIZE})) AS block"
    )
    ranked = top_rows(index_df, ["lookup", "cell"], endpoint.answer, depth)
    ranked = ranked.selectExpr(
        "lookup", "cell", f"(rank - 1) DIV {_BLOCK_SIZE} AS block", *endpoint.answer
    )
    candidates = skew_join(blocks, ranked, ["lookup", "cell", "block"]).drop(
        "lookup", "cell", "block", "count"
    )

    pages = top_rows(candidates, ["call_id"], endpoint.answer, depth).filter(
        "rank - offset BETWEEN 1 AND limit"
    )
    return pages.join(totals, "call_id").selectExpr(
        "call_id", "bigint(rank - 1) position", *endpoint.answer, "total"
    )


def _build_request_probes(requests: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Build one row per request and lead criterion value, with the residual criteria in ``wanted``."""
    names = [criterion.name for criterion in endpoint.criteria]
    lead = F.coalesce(
        *(F.expr(f"if(size(criteria.{name}) > 0, '{name}', NULL)") for name in names)
    )
    values = (
        F.when(lead == name, _to_join_keys(name, f"criteria.{name}")) for name in names
    )
    lookups = F.coalesce(*values, F.array(F.lit("")))
    residual = (
        F.when(
            (lead != name) & F.expr(f"size(criteria.{name}) > 0"),
            F.col(f"criteria.{name}"),
        ).alias(name)
        for name in names
    )
    probes = requests.select(
        "call_id",
        "offset",
        "limit",
        F.struct(*residual).alias("wanted"),
        lookups.alias("all"),
    )
    return probes.withColumn("lookup", F.explode("all")).drop("all")


def _build_inverted_index(records: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Build one row per record and ``lookup`` key, with its ``cell``. The empty key matches every record."""
    names = [criterion.name for criterion in endpoint.criteria]
    values = (
        f"{c.field if c.is_array else f'array({c.field})'} AS {c.name}"
        for c in endpoint.criteria
    )
    lookups = F.concat(
        *(_to_join_keys(name, f"coalesce({name}, array())") for name in names),
        F.array(F.lit("")),
    )
    lead = F.substring_index("lookup", "=", 1)
    cell = F.struct(
        *(
            F.when(lead.isin(names[: i + 1]), F.col(name)).alias(name)
            for i, name in enumerate(names)
        )
    )
    projected = ensure_parallelism(
        records.selectExpr(*endpoint.answer, *values), *endpoint.answer
    )
    return projected.withColumn("lookup", F.explode(lookups)).select(
        "lookup", cell.alias("cell"), *endpoint.answer
    )


def _to_join_keys(name: str, values: str) -> Column:
    """Convert a criterion's distinct non-null ``values`` to string join keys of the form ``name=value``."""
    return F.expr(
        f"transform(array_distinct(array_compact({values})), value -> concat('{name}=', value))"
    )
