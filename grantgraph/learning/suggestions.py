"""Recommend relevant entities that a project does not mention, using matrix factorization of all project-entity links."""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from grantgraph.annotation.entities import explode_entity_sets
from grantgraph.operators.embeddings import factorize
from grantgraph.operators.least_squares import Solver
from grantgraph.operators.lineage import store, store_with_count
from grantgraph.operators.ranking import top_rows
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

DIMENSIONS = 96
PASSES = 6

# Approximate number of (projects, entities) scored per task. Projects are processed in small batches.
_TILE_SHAPE = (10_000, 50_000)
_STEP = 256
_GROUP_COLUMNS = 32


def suggest_entities(
    entity_sets: DataFrame,
    query_sets: DataFrame,
    n: int = 10,
    dimensions: int = DIMENSIONS,
    passes: int = PASSES,
    tile: tuple[int, int] = _TILE_SHAPE,
    seed: int = 0,
) -> DataFrame:
    """Train on the materialized ``entity_sets`` and rank the top ``n`` new entities for the subset in ``query_sets``.

    All links are used in implicit-feedback alternating least squares (Hu et al. 2008), whose cost is linear in the
    link count. Every entity is then scored for every query project in tiles, each emitting only its top results.
    """
    # Entity ids contain a colon, so they cannot collide with application ids.
    links = explode_entity_sets(entity_sets).selectExpr(
        "string(application_id) AS left", "entity_id AS right"
    )
    solver = Solver(dimensions, passes, alpha=30, penalty=0.1, seed=seed)
    vectors = store(factorize(links, solver))
    projects, n_projects = store_with_count(
        query_sets.selectExpr(
            "application_id", "entities", "string(application_id) AS node"
        ).join(vectors, "node")
    )
    entities, n_entities = store_with_count(
        vectors.join(links.selectExpr("right AS node").distinct(), "node")
    )

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        n_tiles = {
            "row": ceil(n_projects / tile[0]) or 1,
            "column": ceil(n_entities / tile[1]) or 1,
        }
        tile_exprs = (
            f"pmod(hash(node), {n_tiles[hash_axis]}) `{hash_axis}`",
            f"explode(sequence(0, {n_tiles[replicate_axis] - 1})) `{replicate_axis}`",
        )
        return df.selectExpr("*", *tile_exprs).groupBy("row", "column")

    top_per_tile = (
        group_by_tile(projects, "row", "column")
        .cogroup(group_by_tile(entities, "column", "row"))
        .applyInArrow(
            lambda left, right: _recommend_for_tile(left, right, n),
            "application_id long, entity_id string, score float",
        )
    )
    suggestions = top_rows(
        top_per_tile, ["application_id"], [F.desc("score"), "entity_id"], n
    )
    return suggestions.select("application_id", "rank", "entity_id")


def hold_out_one_entity(entity_sets: DataFrame, min_entities: int = 5) -> DataFrame:
    """Move one entity, chosen by application id, from each large enough set to ``hidden`` for evaluation."""
    entity_expr = "entities[int(pmod(application_id, size(entities)))]"
    holdout_expr = (
        f"if(size(entities) >= {min_entities}, {entity_expr}, NULL) AS hidden"
    )
    return entity_sets.selectExpr("*", holdout_expr).withColumn(
        "entities", F.expr("array_except(entities, array(hidden))")
    )


def _recommend_for_tile(projects: pa.Table, entities: pa.Table, n: int) -> pa.Table:
    """Return the top ``n`` entities by dot product for each project in a tile, excluding those already linked to it."""
    entities, n = entities.sort_by("node"), min(n, len(entities))
    schema = pa.schema(
        {"application_id": pa.int64(), "entity_id": pa.string(), "score": pa.float32()}
    )
    results = [schema.empty_table()]
    entity_ids = entities["node"].combine_chunks()
    factors = pc.list_flatten(entities["vector"]).to_numpy()
    for batch in (
        projects.combine_chunks().to_batches(_STEP) if n and len(projects) else ()
    ):
        scores = (
            batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            @ factors.reshape(len(entity_ids), -1).T
        )
        linked_columns = (
            pc.index_in(batch["entities"].flatten(), entity_ids)
            .fill_null(-1)
            .to_numpy()
        )
        linked_rows = np.repeat(
            np.arange(len(batch)), batch["entities"].value_lengths()
        )
        scores[
            linked_rows[linked_columns >= 0], linked_columns[linked_columns >= 0]
        ] = -np.inf
        rows = np.repeat(np.arange(len(batch)), n)
        columns = _top_n_indices(scores, n).ravel()
        top_n = pa.table(
            [
                batch["application_id"].take(rows),
                entity_ids.take(columns),
                scores[rows, columns],
            ],
            schema=schema,
        )
        results.append(top_n.filter(np.isfinite(scores[rows, columns])))
    return pa.concat_tables(results)


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of each row's top ``n`` scores, which must lie in the ``n`` groups with the highest maxima."""
    n_rows, n_columns = scores.shape
    n_groups = n_columns // _GROUP_COLUMNS
    if n_groups <= n:
        return np.argpartition(-scores, n - 1)[:, :n]
    n_grouped = n_groups * _GROUP_COLUMNS
    top_groups = _top_n_indices(
        scores[:, :n_grouped].reshape(n_rows, _GROUP_COLUMNS, n_groups).max(axis=1), n
    )
    columns = (top_groups[:, :, None] + np.arange(0, n_grouped, n_groups)).reshape(
        n_rows, -1
    )
    columns = np.hstack(
        [columns, np.tile(np.arange(n_grouped, n_columns), (n_rows, 1))]
    )
    return np.take_along_axis(
        columns,
        np.argpartition(-np.take_along_axis(scores, columns, 1), n - 1)[:, :n],
        1,
    )
