"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import csv
import io
import re
import unicodedata
import zipfile
import zlib
from collections import Counter, defaultdict, deque
from datetime import date
from itertools import groupby
from pathlib import Path

import numpy as np

from grantgraph.schemas import DATE, INT, STRING
from grantgraph.sources.downloads import EXPORT_KINDS
from tests.compare import connect_duckdb, run_reference_sql
from tests.odd_tables import write_folder


def token_spans(text: str) -> list[tuple[int, int]]:
    spans, start = [], 0
    for is_token, run in groupby(
        text, lambda char: unicodedata.category(char)[0] in "LN"
    ):
        end = start + len(list(run))
        if is_token:
            spans.append((start, end))
        start = end
    return spans


def normalize_key(text: str) -> str:
    return " ".join(text[start:end].lower() for start, end in token_spans(text))


def mentions(text: str | None, keys: set[str]) -> list[dict]:
    spans = token_spans(text or "")
    matches = []
    token_idx = 0
    max_tokens = max((key.count(" ") + 1 for key in keys), default=0)
    while token_idx < len(spans):
        for last_idx in reversed(
            range(token_idx, min(token_idx + max_tokens, len(spans)))
        ):
            start = spans[token_idx][0]
            end = spans[last_idx][1]
            if normalize_key(text[start:end]) in keys:
                matches.append(
                    {
                        "text": text[start:end],
                        "start": start,
                        "end": end,
                        "surface_key": normalize_key(text[start:end]),
                    }
                )
                token_idx = last_idx
                break
        token_idx += 1
    return matches


def read_export_lines(data_dir: str) -> list[dict]:
    """Return each recognized file with its non-empty CSV ``lines``. Unreadable files have no lines."""
    csv.field_size_limit(1 << 30)
    content_by_path = dict(
        connect_duckdb(data_dir)
        .sql("SELECT file_path, content FROM export_files")
        .fetchall()
    )
    files = run_reference_sql(data_dir, "catalog_export_files").to_pylist()
    for file in files:
        content = content_by_path[file["file_path"]]
        try:
            if EXPORT_KINDS[file["kind"]].yearly:
                archive = zipfile.ZipFile(io.BytesIO(content))
                text = archive.read(archive.namelist()[0]).decode("latin-1")
            else:
                text = content.decode()
        except (zipfile.BadZipFile, zlib.error, IndexError, UnicodeDecodeError):
            text = ""
        file["lines"] = [
            line for line in csv.reader(io.StringIO(text, newline="")) if line
        ]
    return sorted(files, key=lambda file: (file["version"], file["file_path"]))


def parse_file_records(file: dict) -> list[dict]:
    kind, records = EXPORT_KINDS[file["kind"]], []
    for line_no, line in enumerate(file["lines"][1:], 1):
        if len(line) <= len(file["lines"][0]):
            values = dict(zip(map(str.upper, file["lines"][0]), line, strict=False))
            record = {"file_path": file["file_path"], "line_no": line_no}
            record["file_year" if kind.yearly else "snapshot_epoch"] = file["version"]
            for column in kind.columns:
                record[column.name] = _parse_value(
                    values.get(kind.headers.get(column.name, column.name).upper()),
                    column.dataType,
                )
            records.append(record)
    return records


def read_export_records(data_dir: str, kind: str) -> list[dict]:
    """Return the valid records from the current files of an export kind, in load order."""
    files = (
        file
        for file in read_export_lines(data_dir)
        if file["kind"] == kind and file["is_current"]
    )
    return [record for file in files for record in parse_file_records(file)]


def write_export_tables(data_dir: str, folder: Path) -> str:
    """Write the parsed export files as tables in a data folder, so that the reference SQL can query them."""
    vocabulary_tables = ("lexicon", "stopwords", "curie_prefixes")
    files = read_export_lines(data_dir)
    tables = {
        name: connect_duckdb(data_dir).table(name).to_arrow_table().to_pylist()
        for name in vocabulary_tables
    }
    for name, kind in zip(
        ("projects", "abstracts", "publinks", "patents", "trials"),
        EXPORT_KINDS,
        strict=True,
    ):
        records = (
            record
            for file in files
            if file["kind"] == kind
            for record in parse_file_records(file)
        )
        tables[name] = [
            {
                "row_no": row_no,
                **{
                    key: str(value) if isinstance(value, date) else value
                    for key, value in row.items()
                },
            }
            for row_no, row in enumerate(records)
            if row.get("application_id", 0) is not None
        ]
    return write_folder(folder, **tables)


def _parse_value(text: str | None, data_type):
    if text in (None, "", "NA", "N/A", "NULL", "None"):
        return None
    if data_type == STRING:
        return text
    if data_type == DATE:
        date_match = re.fullmatch(
            r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})", text, re.ASCII
        )
        date_match = date_match or re.fullmatch(
            r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)", text, re.ASCII
        )
        try:
            return date_match and date(*(int(date_match[name]) for name in "ymd"))
        except ValueError:
            return None
    int_match = re.fullmatch(r"(-?\d+)(\.0+)?", text, re.ASCII)
    bound = 2 ** (31 if data_type == INT else 63)
    return (
        int(int_match[1]) if int_match and -bound <= int(int_match[1]) < bound else None
    )


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return dict(adjacency)


def hop_distances(adjacency: dict, source) -> dict:
    hops, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for neighbour in adjacency[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def shortest_paths(edges, source) -> list[tuple]:
    adjacency = build_adjacency(edges)
    hops = hop_distances(adjacency, source)
    return [
        (node, n, min((v for v in adjacency[node] if hops[v] == n - 1), default=None))
        for node, n in hops.items()
    ]


def components(edges) -> list[set]:
    adjacency = build_adjacency(edges)
    connected_components = []
    visited = set()
    for node in adjacency:
        if node not in visited:
            connected_components.append(set(hop_distances(adjacency, node)))
            visited |= connected_components[-1]
    return connected_components


def core_numbers(edges) -> dict:
    remaining = build_adjacency(edges)
    cores = {}
    k = 0
    while remaining:
        min_degree_node = min(remaining, key=lambda node: len(remaining[node]))
        cores[min_degree_node] = k = max(k, len(remaining[min_degree_node]))
        for neighbour in remaining.pop(min_degree_node):
            remaining[neighbour].remove(min_degree_node)
    return cores


def pagerank(edges, source=None) -> dict:
    adjacency = build_adjacency(edges)
    node_index = {node: i for i, node in enumerate(adjacency)}
    src, dst = np.array(
        [(node_index[a], node_index[b]) for a in adjacency for b in adjacency[a]]
    ).T
    restart = np.array(
        [
            1 / len(node_index) if source is None else float(node == source)
            for node in node_index
        ]
    )
    scores, degrees = restart, np.bincount(src)
    for _ in range(250):
        scores = 0.15 * restart + 0.85 * np.bincount(dst, (scores / degrees)[src])
    return dict(zip(node_index, scores.tolist(), strict=True))


def modularity(weighted_edges, community: dict) -> float:
    total_weight = sum(weight for *_, weight in weighted_edges)
    strengths = Counter()
    for a, b, weight in weighted_edges:
        strengths[community[a]] += weight
        strengths[community[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in weighted_edges if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (strength / (2 * total_weight)) ** 2 for strength in strengths.values()
    )


def area_under_curve(outcomes_and_scores) -> float:
    positive_scores, negative_scores = (
        [score for outcome, score in outcomes_and_scores if outcome is label]
        for label in (True, False)
    )
    return float(
        (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    )
