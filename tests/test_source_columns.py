"""Tests for building a graph that preserves every column of its source files."""

from collections import Counter

from grantgraph.cli import JOBS
from tests import brute_force, odd_tables
from tests.compare import assert_rows, collect_sorted_rows, run_reference_sql

ID_SPEC_BY_KIND = {
    "project": ("nihreporter.project:", "application_id"),
    "patent": ("google.patent:US", "patent_id"),
    "clinical_trial": ("clinicaltrials:", "nct_id"),
}
# Includes column names that the library or an importer uses internally.
HEADERS = [
    "APPLICATION_ID",
    "PROJECT_TITLE",
    "LOAD_ORDER",
    "LINE_NO",
    "_file_path",
    ":LABEL",
    "c0",
    "a.`b\t",
    "FY",
]


def reference_source_columns(data_dir: str) -> dict[str, list[dict]]:
    columns_by_node = {}
    for file in brute_force.read_export_lines(data_dir):
        if not file["is_current"] or file["kind"] not in ID_SPEC_BY_KIND:
            continue
        prefix, key = ID_SPEC_BY_KIND[file["kind"]]
        for record in brute_force.parse_file_records(file):
            cells = sorted(
                zip(
                    map(str.lower, file["lines"][0]),
                    file["lines"][record["line_no"]],
                    strict=False,
                )
            )
            non_null_cells = [
                {"column_name": name, "value": value}
                for name, value in cells
                if value not in ("", "NA", "N/A", "NULL", "None")
            ]
            if (
                file["kind"] == "project"
                or f"{prefix}{record[key]}" not in columns_by_node
            ):
                columns_by_node[f"{prefix}{record[key]}"] = non_null_cells
    return columns_by_node


def test_nodes_preserve_all_source_record_values(spark, tmp_path):
    tables = odd_tables.make_edge_case_tables()
    values = ["7.0", "A ring", 3, "$1,200", "x", "y", ' "\r\n', "z", "NA"]
    extra_archive = odd_tables.make_zip(odd_tables.as_csv([HEADERS, values]))
    tables["export_files"].append(
        ("c/RePORTER_PRJ_C_FY2024.zip", odd_tables.START_TIME, extra_archive)
    )
    data_dir = odd_tables.write_folder(tmp_path / "data", **tables)

    loaded_dir = brute_force.write_export_tables(data_dir, tmp_path / "loaded")
    columns_by_node = reference_source_columns(data_dir)
    edge_counts = Counter()
    for src, dst, _, n in collect_sorted_rows(
        run_reference_sql(loaded_dir, "load_graph_edges")
    ):
        edge_counts.update({src: n, dst: n})
    nodes = collect_sorted_rows(
        run_reference_sql(loaded_dir, "load_graph_nodes"), "id", "label", "name"
    )
    assert len(columns_by_node["nihreporter.project:7"]) == len(HEADERS) - 1
    expected = [
        (*node, columns_by_node.get(node[0], []), edge_counts[node[0]])
        for node in nodes
    ]
    assert_rows(JOBS["graph_with_source_columns"](spark, data_dir), expected)
