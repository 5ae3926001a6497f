"""Test that the core jobs avoid unnecessary reads and shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from grantgraph.annotation.tagger import Tagger
from grantgraph.cli import JOBS
from grantgraph.graph.build import link_edges, outcome_links
from grantgraph.graph.load import flag_dangling_edges
from grantgraph.graph.refresh import compute_edge_changes
from grantgraph.ingest.loads import load_exports
from grantgraph.operators.ranking import top_rows
from grantgraph.operators.skew import lookup_join, ensure_parallelism
from grantgraph.plans.warehouse import Warehouse
from grantgraph.search.criteria import matching_projects, matching_publications
from grantgraph.sources.downloads import read_download_folder
from grantgraph.sources.tables import write_table
from tests import odd_tables
from tests.compare import assert_rows, explain_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("catalog_export_files", "content"),
        ("missing_export_files", "content"),
        ("project_nodes", "pi_names"),
        ("link_edges", "project_title"),
        ("term_edges", "org_name"),
        ("institute_publication_counts", "total_cost"),
        ("entity_funding_by_year", "org_name"),
        ("search_by_people", "abstract_text"),
    ],
)
def test_columns_are_pruned_and_joins_have_keys(
    spark, odd_dir, configure, name, unneeded
):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 1000,
        }
    )
    plan = explain_plan(JOBS[name](spark, odd_dir))
    assert "FileScan" in plan
    assert not [
        token
        for token in (unneeded, "CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if token in plan
    ]


def test_multi_file_input_is_tagged_without_shuffle(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, odd_dir)
    texts = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism).selectExpr(
        "id", "'a ring' AS text"
    )
    tagged = Tagger(warehouse.lexicon.keys()).tag(
        write_table(texts, str(tmp_path / "texts")), ["text"], ["start"]
    )
    assert "Exchange" not in explain_plan(tagged)


def test_unrequested_export_kinds_are_not_read(spark, tmp_path, configure):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/RePORTER_PUBLINK_C_2020.zip").write_bytes(
        odd_tables.make_zip("PMID\n1\n")
    )
    (tmp_path / "in/RePORTER_PRJABS_C_FY2020.zip").write_bytes(bytes(5000))
    configure({"spark.sql.sources.binaryFile.maxLength": 1000})
    tables = load_exports(
        read_download_folder(spark, str(tmp_path / "in")),
        ["publink"],
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(tables["publink"], "pmid") == [(1,)]


def test_multi_file_abstracts_are_not_shuffled_or_broadcast(spark, tmp_path):
    tables = odd_tables.make_edge_case_tables()
    n_files = spark.sparkContext.defaultParallelism
    data_dir = odd_tables.write_folder(tmp_path, **tables | {"abstracts": []})
    for part in range(n_files):
        odd_tables.add_part(data_dir, "abstracts", tables["abstracts"][part::n_files])
    plan = explain_plan(JOBS["term_edges"](spark, data_dir))
    tagger_subplan = re.search(
        r"MapInArrow[^\n]*abstract_annotations.*?FileScan[^\n]*", plan, re.DOTALL
    )[0]
    assert "Exchange" not in tagger_subplan and "abstract_text" not in plan.replace(
        tagger_subplan, ""
    )


def max_task_row_fraction(df, n_rows: int) -> float:
    partition_sizes = [
        n for _, n in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == n_rows
    return max(partition_sizes) / n_rows


def make_skewed_core_project(spark, pmid_expr: str) -> tuple:
    """Build one core project with 2,000 applications and 5,000 links, plus ten with one of each."""
    core = "if(id < 0, string(id), 'hot')"
    columns = ("id application_id", f"{core} core_project_num", "'title' project_title")
    links = spark.range(-10, 5000).selectExpr(
        f"{pmid_expr} AS pmid", f"{core} AS project_number", "2025 AS file_year"
    )
    return (
        spark.range(-10, 2000).selectExpr(*columns, "2020 file_year", "id load_order"),
        links,
    )


@pytest.mark.parametrize(
    "pmid", ["id", "7L"], ids=["distinct_links", "identical_links"]
)
def test_link_edges_distribute_core_project_skewed_on_both_sides(
    spark, configure, pmid
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 40}
    )
    projects, links = make_skewed_core_project(spark, pmid)
    assert (
        max_task_row_fraction(link_edges(projects, outcome_links(links)), 10_000_010)
        < 0.3
    )


def test_edge_refresh_distributes_skewed_core_project(spark, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 40}
    )
    assert (
        max_task_row_fraction(
            compute_edge_changes(*make_skewed_core_project(spark, "id"), 2025),
            10_000_010,
        )
        < 0.3
    )


def test_top_rows_preserves_scan_parallelism_and_merges_hierarchically(spark):
    top = top_rows(spark.range(0, 3_000_000, 1, 120), [], [F.desc("id")], 15_000)
    plan = explain_plan(top)
    assert (
        "Coalesce" not in plan
        and "splits=120" in plan
        and "RoundRobinPartitioning(2)" in plan
    )
    assert_rows(top, [(3_000_000 - rank, rank) for rank in range(1, 15_001)])


def test_ensure_parallelism_never_reduces_partition_count(spark, tmp_path, configure):
    cores = spark.sparkContext.defaultParallelism
    one_file = write_table(spark.range(0, 100_000, 1, 1), str(tmp_path / "one"))
    assert ensure_parallelism(one_file, "id").rdd.getNumPartitions() == cores
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    for df in (
        one_file.filter("id > 0"),
        spark.range(0, 9999, 1, 3 * cores),
        spark.range(9).repartition(3 * cores),
    ):
        assert (
            ensure_parallelism(df, "id").rdd.getNumPartitions()
            == df.rdd.getNumPartitions()
            > cores
        )


@pytest.mark.parametrize(
    "name", ["search_by_award_codes", "search_by_ranges_and_flags"]
)
def test_searches_sharing_a_scan_push_down_filters(spark, odd_dir, name):
    assert "PushedFilters: [Or(" in explain_plan(JOBS[name](spark, odd_dir))


def test_long_id_lists_and_dataframes_use_semi_join(spark, odd_dir):
    warehouse = Warehouse(spark, odd_dir)
    ids = [*range(0, 40_000, 2), 4, None]
    for search_fn, records, criterion, field in (
        (matching_publications, warehouse.publications, "pmids", "pmid"),
        (
            matching_projects,
            warehouse["project_records"],
            "fiscal_years",
            "fiscal_year",
        ),
    ):
        for values in (ids, spark.range(0, 40_000, 2).selectExpr("int(id)")):
            matches = search_fn(records, {criterion: values})
            assert "LeftSemi" in explain_plan(matches)
            assert_rows(
                matches.select("appl_id", field),
                records.filter(f"{field} % 2 = 0").select("appl_id", field),
            )
    assert matching_publications(
        warehouse.publications, {"pmids": spark.range(0)}
    ).isEmpty()


def test_lookup_join_broadcasts_only_within_row_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    small, large = (
        lookup_join(spark.range(20), spark.range(5), "id", broadcast_rows=limit)
        for limit in (5, 4)
    )
    assert "Broadcast" in explain_plan(small) and "Broadcast" not in explain_plan(large)
    assert_rows(small, large)


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 20], ids=["few_missing_ids", "too_many_to_broadcast"]
)
def test_flags_dangling_edges_with_minimal_shuffle(spark, configure, broadcast_rows):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    columns = (
        "string(nullif(id % 1030, 0)) AS src",
        "string(nullif(id % 1019, 5)) AS dst",
        "'type' AS type",
    )
    edges = spark.range(0, 10_000, 1, 2).selectExpr(*columns)
    nodes = spark.range(1000).selectExpr("string(id) AS id")
    flagged = flag_dangling_edges(edges, nodes, broadcast_rows)
    rows = collect_sorted_rows(
        flagged.selectExpr("*", "spark_partition_id() < 2 AS stayed")
    )

    node_ids = set(map(str, range(1000)))
    flags = {(1, 1): None, (0, 1): "src", (1, 0): "dst", (0, 0): "both"}
    assert_rows(edges, [row[:3] for row in rows])
    assert all(
        missing == flags[src in node_ids, dst in node_ids]
        for src, dst, _, missing, _ in rows
    )
    if broadcast_rows == 1000:
        assert "Exchange hashpartitioning" not in explain_plan(flagged)
    else:
        assert 9000 < sum(unshuffled for *_, unshuffled in rows) < 10_000
