"""Tests for graph building on a hand-computed example, algorithms against brute force, and incremental updates."""

import gzip
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from grantgraph import stages
from grantgraph.graph import algorithms, build, model
from grantgraph.graph.files import GRAPH_FILES, IMPORT_HEADERS
from grantgraph.graph.refresh import PublicationEdges
from grantgraph.ingest import history
from grantgraph.plans import entities, graph, portfolio
from grantgraph.plans.warehouse import Warehouse
from grantgraph.sources.folders import VersionedOutput
from tests import brute_force, odd_tables
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
    run_reference_sql,
    table,
)


def write_small_dataset(folder, **overrides) -> str:
    titles = [
        (1, "R01A", "Red widget study"),
        (2, "R01A", "Ring"),
        (3, "R01A", None),
        (4, None, "thon"),
        (5, "R01B", "No"),
    ]
    abstracts = [
        (1, "A widget and a red widget."),
        (2, "widget"),
        (3, "small ring cells"),
        (4, None),
    ]
    abstracts += [(5, "widget    "), (5, "the widget again"), (9, "orphan widget")]
    tables = {
        "projects": [
            {
                "row_no": app_id,
                "file_year": 2020,
                "application_id": app_id,
                "core_project_num": core,
                "project_title": title,
            }
            for app_id, core, title in titles
        ],
        "abstracts": [(row_no, 2020, *row) for row_no, row in enumerate(abstracts)],
        "patents": [
            (1, 1, "100", "B\r\nA", "R01A", None),
            (2, 1, "100", "A", "R01B", None),
            (3, 1, "RE2", None, None, None),
        ],
        "trials": [
            (1, 1, "NCT1", "T", "R01B", None),
            (2, 1, "NCT1", "T", "R01B", None),
            (3, 1, "NCT2", "U", "R01Z", None),
        ],
        "publinks": [(11, "R01A", 2020), (11, "R01B", 2020), (12, None, 2020)],
        "lexicon": [
            ("widget", "MESH", "D001", "Widget", 90.0),
            ("red widget", "MESH", "D002", "Red widget", 90.0),
            ("ring", "HGNC", "11", "RING1", 80.0),
            ("ring", "MESH", "D003", "Ring", 60.0),
            ("thon", "NOSUCH", "1", "Unregistered", 70.0),
        ],
        "curie_prefixes": [("mesh", "mesh", None), ("hgnc", "hgnc", None)],
    }
    return odd_tables.write_folder(folder, **tables | overrides)


def test_small_graph_matches_hand_computed_results(spark, tmp_path):
    summary_df = graph.build_graph_files(
        spark, write_small_dataset(tmp_path / "data"), str(tmp_path)
    )
    assert collect_sorted_rows(summary_df) == [
        ("bio_entity_nodes", 4, 1, 3),
        ("clinical_trial_nodes", 2, 0, 2),
        ("patent_nodes", 3, 0, 2),
        ("patent_trial_publink_project_edges", 10, 0, 9),
        ("project_entity_edges", 6, 1, 4),
        ("publication_nodes", 3, 0, 2),
        ("research_project_nodes", 4, 0, 4),
    ]
    folder = VersionedOutput(spark, f"{tmp_path}/graph_files").current()
    assert (
        spark.read.text(f"{folder}/clinical_trial_nodes").first().value
        == "id:ID\t:LABEL\tstudy"
    )
    assert (
        spark.read.text(f"{folder}/project_entity_edges").first().value
        == ":START_ID\t:END_ID\t:TYPE"
    )

    loaded_graph = stages.load_graph_files(
        spark, f"{tmp_path}/graph_files", f"{tmp_path}/graph"
    )
    assert (
        loaded_graph.nodes.count(),
        model.get_one_hop_paths(loaded_graph).count(),
    ) == (13, 13)
    assert (
        dict(collect_sorted_rows(loaded_graph.nodes, "id", "name"))[
            "google.patent:US100"
        ]
        == "B  A"
    )
    folder = VersionedOutput(spark, f"{tmp_path}/graph").current()
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/skipped_nodes")) == [
        (None, "missing_id", 1, ["bio_entity_nodes"]),
        ("google.patent:US100", "duplicate_id", 1, ["patent_nodes"]),
        ("pubmed:11", "duplicate_id", 1, ["publication_nodes"]),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/skipped_edges"), "src", "dst", "missing_end"
    ) == [
        ("nihreporter.project:3", "google.patent:US100", "src"),
        ("nihreporter.project:3", "pubmed:11", "src"),
        ("nihreporter.project:4", None, "dst"),
    ]


def test_imports_single_file_tsvs_from_external_tool(spark, tmp_path):
    lines = {
        "research_project_nodes": 'p:1\tResearchProject\t\t\t\t"Two\nlines"\t2020.0'
        + "\t" * 8
        + "\n",
        "patent_nodes": "x:1\tPatent\t\nx:1\tPatent\tSecond\n",
        "project_entity_edges": "p:1\tx:1\thas\np:1\tx:2\thas\n",
    }
    for name, schema in GRAPH_FILES.items():
        header = "\t".join(
            IMPORT_HEADERS.get(column, column) for column in schema.names
        )
        (tmp_path / f"{name}.tsv.gz").write_bytes(
            gzip.compress(f"{header}\n{lines.get(name, '')}".encode())
        )
    loaded_graph = stages.load_graph_files(spark, str(tmp_path), f"{tmp_path}/graph")
    assert collect_sorted_rows(loaded_graph.nodes, "id", "name", "fiscal_year") == [
        ("p:1", "Two\nlines", 2020),
        ("x:1", None, None),
    ]
    assert collect_sorted_rows(loaded_graph.edges) == [("p:1", "x:1", "has", 1)]


def test_all_labels_share_one_id_space(spark, tmp_path):
    lexicon = [
        ("widget", "PMID", "11", "A paper", 1.0),
        ("ring", "GRANT", "3", "A grant", 1.0),
    ]
    prefixes = [("pmid", "pubmed", None), ("grant", "nihreporter.project", None)]
    folder = write_small_dataset(tmp_path, lexicon=lexicon, curie_prefixes=prefixes)
    loaded_graph = Warehouse(spark, folder).graph()
    assert not isinstance(loaded_graph, model.DerivedGraph)
    assert dict(collect_sorted_rows(loaded_graph.labels()))["pubmed:11"] == "BioEntity"
    assert_matches_sql(
        model.compute_degree_distribution(loaded_graph),
        folder,
        "graph_degree_distribution",
    )
    edges = collect_sorted_rows(
        run_reference_sql(folder, "load_graph_edges"), "src", "dst"
    )
    assert_rows(
        algorithms.compute_node_pagerank(loaded_graph).drop("label"),
        brute_force.pagerank(edges).items(),
        rel=1e-6,
    )
    assert_rows(
        algorithms.find_shortest_paths(loaded_graph, "pubmed:11").drop("label"),
        brute_force.shortest_paths(edges, "pubmed:11"),
    )


def test_unknown_application_produces_node_with_null_properties(spark, odd_dir):
    nodes_df = build.project_nodes(
        Warehouse(spark, odd_dir).projects,
        table(spark, "application_id", [(9999,), (9999,)]),
    )
    assert collect_sorted_rows(nodes_df) == [
        ("nihreporter.project:9999", "ResearchProject", *[None] * 13)
    ]


def load_reference_graph(data_dir: str) -> tuple[dict, list]:
    labels = dict(
        collect_sorted_rows(
            run_reference_sql(data_dir, "load_graph_nodes"), "id", "label"
        )
    )
    return labels, collect_sorted_rows(
        run_reference_sql(data_dir, "load_graph_edges"), "src", "dst"
    )


def test_pagerank(spark, small_dir):
    labels, edges = load_reference_graph(small_dir)
    expected = [
        (node, labels[node], score)
        for node, score in brute_force.pagerank(edges).items()
    ]
    assert_rows(graph.graph_pagerank(spark, small_dir), expected, rel=2e-7)


def test_shortest_paths(spark, data_dir):
    labels, edges = load_reference_graph(data_dir)
    expected = [
        (node, labels[node], hops, via)
        for node, hops, via in brute_force.shortest_paths(edges, "chmx:3")
    ]
    assert_rows(graph.hops_from_entity(spark, data_dir), expected)


def test_shortest_paths_from_structurally_equivalent_missing_and_isolated_nodes(
    spark, tmp_path
):
    folder = write_small_dataset(tmp_path)
    loaded_graph = Warehouse(spark, folder).graph()
    expected = brute_force.shortest_paths(load_reference_graph(folder)[1], "pubmed:11")
    assert_rows(
        algorithms.find_shortest_paths(loaded_graph, "pubmed:11").drop("label"),
        expected,
    )
    assert algorithms.find_shortest_paths(loaded_graph, "nowhere:1").isEmpty()
    assert collect_sorted_rows(
        algorithms.find_shortest_paths(loaded_graph, "pubmed:12")
    ) == [("pubmed:12", "Publication", 0, None)]


def test_related_entities(spark, small_dir):
    edges = collect_sorted_rows(run_reference_sql(small_dir, "application_entities"))
    scores = brute_force.pagerank(edges, "chmx:3")
    reachable = [
        node
        for node in brute_force.hop_distances(
            brute_force.build_adjacency(edges), "chmx:3"
        )
        if isinstance(node, str)
    ]
    total = sum(scores[entity] for entity in reachable)
    assert_rows(
        entities.related_entities(spark, small_dir),
        [(e, scores[e] / total) for e in reachable],
        rel=1e-6,
    )


def test_every_node_has_an_embedding(spark, odd_dir):
    labels, edges = load_reference_graph(odd_dir)
    rows = collect_sorted_rows(graph.graph_node_embeddings(spark, odd_dir))
    assert [row[:2] for row in rows] == sorted(labels.items())
    adjacency = brute_force.build_adjacency(edges)
    assert [np.linalg.norm(vector) for *_, vector in rows] == pytest.approx(
        [float(node in adjacency) for node, *_ in rows]
    )


def test_embeddings_predict_held_out_edges(spark, sample_dir):
    rng = random.Random(1)
    edges = [
        (f"p{app_id}", entity, "has")
        for app_id, entity in collect_sorted_rows(
            run_reference_sql(sample_dir, "application_entities")
        )
    ]
    held_out = rng.sample(edges, 500)
    nodes_df = table(
        spark, "id, label", {(node, "Node") for edge in edges for node in edge[:2]}
    )
    embeddings_df = algorithms.compute_node_embeddings(
        model.Graph(
            nodes_df, table(spark, "src, dst, type", set(edges) - set(held_out))
        )
    )
    vectors = dict(collect_sorted_rows(embeddings_df, "id", "embedding"))
    positives = [(True, np.dot(vectors[src], vectors[dst])) for src, dst, _ in held_out]
    negatives = [
        (False, np.dot(vectors[edge[0]], vectors[next_edge[1]]))
        for edge, next_edge in pairwise(held_out)
    ]
    assert brute_force.area_under_curve(positives + negatives) > 0.85


def test_research_components(spark, data_dir):
    cores = {
        core
        for (core,) in collect_sorted_rows(
            run_reference_sql(data_dir, "core_project_applications"), "core_project_num"
        )
    }
    links = collect_sorted_rows(
        run_reference_sql(data_dir, "outcome_links"), "core_project_num", "dst"
    )
    edges = [
        (core, outcome) for core, outcome in links if core in cores and outcome
    ] + [(core, core) for core in cores]
    components = [nodes & cores for nodes in brute_force.components(edges)]
    expected = [
        (core, min(component), len(component))
        for component in components
        for core in component
    ]
    assert_rows(portfolio.research_components(spark, data_dir), expected)


def test_resolves_organizations_transitively_by_shared_identifiers(spark, data_dir):
    rows = (
        connect_duckdb(data_dir)
        .sql("SELECT appl_id, organization FROM project_records")
        .fetchall()
    )
    orgs = {app_id: org or {} for app_id, org in rows}
    id_types = ("duns", "uei", "ipf")
    edges = [
        (app_id, (id_type, org[id_type]) if org.get(id_type) else app_id)
        for app_id, org in orgs.items()
        for id_type in id_types
    ]
    expected = []
    for nodes in brute_force.components(edges):
        app_ids = nodes & orgs.keys()
        name_counts = Counter(
            orgs[app_id]["name"]
            for app_id in app_ids
            if orgs[app_id].get("name") is not None
        )
        most_common_name = max(sorted(name_counts), key=name_counts.get, default=None)
        expected += [
            (app_id, min(app_ids), len(app_ids), most_common_name) for app_id in app_ids
        ]
    assert_rows(portfolio.resolve_organizations(spark, data_dir), expected)


def test_investigator_core_numbers(spark, data_dir):
    edges = collect_sorted_rows(
        run_reference_sql(data_dir, "investigator_collaboration"), "pi_a", "pi_b"
    )
    adjacency = brute_force.build_adjacency(edges)
    core_numbers = brute_force.core_numbers(edges)
    investigators = collect_sorted_rows(
        run_reference_sql(data_dir, "investigator_portfolios"), "pi_id"
    )
    expected = [
        (pi_id, len(adjacency.get(pi_id, ())), core_numbers.get(pi_id, 0))
        for (pi_id,) in investigators
    ]
    assert_rows(portfolio.investigator_core_numbers(spark, data_dir), expected)


def test_entity_communities_are_connected_and_meet_modularity_threshold(
    spark, small_dir
):
    edges = collect_sorted_rows(
        run_reference_sql(small_dir, "entity_cooccurrence"),
        "entity_a",
        "entity_b",
        "n_projects",
    )
    actual = entities.entity_communities(spark, small_dir).toArrow()
    community = dict(collect_sorted_rows(actual, "entity_id", "community"))
    assert brute_force.modularity(edges, community) >= 0.3

    strengths = Counter()
    for a, b, weight in edges:
        strengths.update({a: weight, b: weight})
    internal_edges = [(a, b) for a, b, _ in edges if community[a] == community[b]] + [
        (node, node) for node in strengths
    ]
    components = brute_force.components(internal_edges)
    assert_rows(
        actual,
        [
            (node, strengths[node], min(nodes), len(nodes))
            for nodes in components
            for node in nodes
        ],
    )


def test_incremental_edge_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, odd_dir)
    edges = PublicationEdges(spark, str(tmp_path))
    projects_df = warehouse.lines("projects")
    links_df = warehouse["publinks"]
    edges.create(projects_df, links_df, 2024)
    with pytest.raises(ValueError):
        edges.refresh(projects_df, links_df, 2026)
    for year in (2025, 2026, 2026):
        edges.refresh(
            projects_df.filter(f"file_year <= {year}"),
            links_df.filter(f"file_year <= {year}"),
            year,
        )
    rebuilt = [
        edge
        for edge in collect_sorted_rows(run_reference_sql(odd_dir, "load_graph_edges"))
        if edge[2] == "has_publication"
    ]
    assert_rows(
        edges.read(),
        [
            (int(src.split(":")[1]), int(dst.split(":")[1]), n)
            for src, dst, _, n in rebuilt
        ],
    )


def test_status_history_updates_incrementally_and_ignores_replayed_snapshots(
    spark, odd_dir, tmp_path
):
    trials_df = Warehouse(spark, odd_dir).lines("trials")
    for epochs in ("999", "1000", "1000", "999, 1500, 2000", "1000", "2000"):
        merged_df = history.update_status_history(
            trials_df.filter(f"snapshot_epoch IN ({epochs})"), str(tmp_path)
        )
    assert_matches_sql(merged_df, odd_dir, "trial_status_history")
