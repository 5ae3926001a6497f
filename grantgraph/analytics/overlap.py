"""Similarity search over the entity sets of applications from different core projects.

Renewals reuse their text, so identical entity sets are deduplicated into *profiles* before comparison and
joined back to applications only at the end. ``entity_sets`` is the output of
``annotation.entities.entity_sets`` with ``core_project_num``.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.crowds import find_nearest_in_hot_buckets
from grantgraph.operators.lineage import store
from grantgraph.operators.ranking import Order, top_rows, with_position
from grantgraph.operators.similarity import (
    HOT_BUCKET_SETS,
    find_similar_sets,
    find_similar_sets_and_hot_buckets,
)
from grantgraph.operators.skew import (
    get_shuffle_partition_count,
    lookup_join,
    skew_join,
    ensure_parallelism,
    tiled_join,
)

MIN_ENTITIES = 5
# Similarity thresholds to search first when there are many profiles. This one resolves near-duplicates.
_SIMILARITY_TIERS = (Fraction(4, 5),)
# Above this many profiles, a dense cluster can produce more pairs than a single task should generate.
_DENSE_CLUSTER_SIZE = 1000
_SETTLED = "settled"
_SIDES = ("true", "false")


def find_similar_projects(
    entity_sets: DataFrame,
    threshold: Fraction = Fraction(7, 10),
    min_entities: int = MIN_ENTITIES,
) -> DataFrame:
    """Find all application pairs from different core projects with a Jaccard similarity of at least ``threshold``.

    Profiles are joined to core projects before applications, so duplicates within a project generate no pairs.
    """
    applications, profiles = _build_profiles(entity_sets, min_entities)
    similar_pairs = store(
        find_similar_sets(profiles, threshold).union(_build_self_pairs(profiles))
    )
    profile_cores = applications.select("profile", "core").distinct()
    with_core_a = skew_join(similar_pairs, profile_cores.toDF("id_a", "core_a"), "id_a")
    with_both_cores = tiled_join(
        with_core_a, profile_cores.toDF("id_b", "core_b"), "id_b"
    )
    core_pairs = with_both_cores.filter(
        "if(id_a = id_b, core_a < core_b, core_a != core_b)"
    )
    with_application_a = store(
        skew_join(
            core_pairs, applications.toDF("x", "id_a", "core_a"), ["id_a", "core_a"]
        )
    )
    return tiled_join(
        with_application_a, applications.toDF("y", "id_b", "core_b"), ["id_b", "core_b"]
    ).selectExpr(
        "least(x, y) application_a",
        "greatest(x, y) application_b",
        "n_shared",
        "n_shared / n_either AS similarity",
    )


def find_nearest_projects(
    entity_sets: DataFrame,
    k: int = 5,
    threshold: Fraction = Fraction(2, 5),
    min_entities: int = MIN_ENTITIES,
    many_profiles: int = 200_000,
    crowd_sets: int = HOT_BUCKET_SETS,
) -> DataFrame:
    """Find each application's ``k`` nearest neighbours in other core projects, breaking ties by smallest id.

    The number of pairs above a low threshold is quadratic in the table size. With more than ``many_profiles``
    profiles, the search therefore starts at high thresholds and then skips pairs where both profiles already have
    enough neighbours. The denser the data, the fewer profiles remain. Hot buckets (more than ``crowd_sets`` profiles
    under one entity) are compared as matrices, emitting only each profile's top matches. The result is always exact.
    """
    applications, profiles = _build_profiles(
        _mask_unshared_entities(entity_sets, min_entities), min_entities
    )
    neighbor_pool = _prune_candidates(
        applications.toDF("neighbor_id", "other", "neighbor_core"),
        "other",
        ["neighbor_id"],
        k,
    )
    order = [F.desc("similarity"), "neighbor_id"]
    tiers = (
        [tier for tier in _SIMILARITY_TIERS if tier > threshold]
        if profiles.count() > many_profiles
        else []
    )

    # Masked (null) entities never match, even between applications with the same profile.
    self_pairs = profiles.selectExpr(
        "id AS id_a", "id AS id_b", "size(array_compact(items)) AS n_shared", "items"
    )
    self_pairs = self_pairs.selectExpr(
        "id_a", "id_b", "n_shared", "2 * size(items) - n_shared AS n_either"
    )
    fill_nulls_expr = "transform(items, (item, i) -> nvl(concat('entity ', item), concat('blank ', id, ' ', i)))"
    profiles = profiles.selectExpr(
        "id", f"{fill_nulls_expr} AS items", "items AS entities", "owner"
    )

    top_candidates, is_new = None, "true"
    for tier in [*tiers, threshold]:
        meets_tier = f"n_shared * {tier.denominator}L >= n_either * {tier.numerator}L"
        pairs, hot_buckets = find_similar_sets_and_hot_buckets(
            profiles, tier, crowd_sets=crowd_sets
        )
        pairs = self_pairs.filter(meets_tier).union(pairs).filter(is_new)
        both_directions = "array_distinct(array(struct(id_a AS profile, id_b AS other), struct(id_b AS profile, id_a AS other)))"
        matches = skew_join(
            pairs.selectExpr(
                f"inline({both_directions})", "n_shared / n_either AS similarity"
            ),
            neighbor_pool,
            "other",
        )
        matches = (
            matches.drop("other")
            if top_candidates is None
            else matches.drop("other").unionByName(top_candidates)
        )
        if hot_buckets is not None:
            matches = matches.unionByName(
                _find_cluster_candidates(hot_buckets, profiles, neighbor_pool, tier, k)
            ).distinct()
        # Prune before materializing, so each tier's output scales with the number of profiles rather than pairs.
        top_candidates = store(_prune_candidates(matches, "profile", order, k))
        is_new = f"NOT ({meets_tier})"
        # A full candidate list is final. Those profiles share a sentinel owner, as same-owner sets are never paired.
        finalized = (
            top_candidates.groupBy("profile")
            .count()
            .filter(f"count = {2 * k}")
            .toDF("id", "count")
        )
        owner = F.expr(f"if(count > 0, '{_SETTLED}', owner)")
        profiles = (
            profiles.join(finalized, "id", "left")
            .withColumn("owner", owner)
            .drop("count")
        )

    candidates = skew_join(applications, top_candidates, "profile").filter(
        "core != neighbor_core"
    )
    return top_rows(
        candidates.select("application_id", "neighbor_id", "similarity"),
        ["application_id"],
        order,
        k,
    )


def approx_nearest_projects(
    entity_sets: DataFrame,
    k: int = 5,
    threshold: Fraction = Fraction(2, 5),
    min_entities: int = MIN_ENTITIES,
) -> DataFrame:
    """Run ``find_nearest_projects``, using tiered search once the table is large enough to contain a dense cluster.

    The result is exact, whereas size-capped hash buckets would lose recall as the data gets denser.
    """
    return find_nearest_projects(
        entity_sets, k, threshold, min_entities, many_profiles=_DENSE_CLUSTER_SIZE
    )


def _find_cluster_candidates(
    hot_buckets: DataFrame,
    profiles: DataFrame,
    neighbor_pool: DataFrame,
    tier: Fraction,
    k: int,
) -> DataFrame:
    """Find candidates for each unfinalized profile among the applications on the opposite side of its hot buckets."""
    # Replicate each set to its buckets only after the joins, so the copies are shuffled just once.
    assignments = hot_buckets.repartition(
        get_shuffle_partition_count(hot_buckets.sparkSession), "id"
    ).groupBy("id")
    assignments = assignments.agg(
        *(
            F.expr(f"collect_list(if(side = {side}, crowd, NULL)) AS on_{side}")
            for side in _SIDES
        )
    )
    members = store(
        assignments.join(profiles.selectExpr("id", "entities AS items", "owner"), "id")
    )

    def build_bucket_expr(true_buckets: str, false_buckets: str) -> str:
        key_exprs = (
            f"transform({buckets}, c -> xxhash64(c, {side}))"
            for buckets, side in zip((true_buckets, false_buckets), _SIDES)
        )
        return f"explode({' || '.join(key_exprs)}) AS crowd"

    # A query profile on both sides of a bucket covers the whole bucket from the true side alone.
    query_bucket_expr = build_bucket_expr("on_true", "array_except(on_false, on_true)")
    queries = members.filter(f"NOT owner <=> '{_SETTLED}'").selectExpr(
        query_bucket_expr, "id", "items"
    )
    targets = ensure_parallelism(
        store(
            skew_join(members.withColumnRenamed("id", "other"), neighbor_pool, "other")
        )
    ).selectExpr(
        build_bucket_expr("on_false", "on_true"),
        "neighbor_id AS id",
        "items",
        "neighbor_core AS owner",
    )
    matches = find_nearest_in_hot_buckets(queries, targets, tier, n=2 * k, per_owner=k)
    return matches.toDF("profile", "neighbor_id", "neighbor_core", "similarity")


def _mask_unshared_entities(entity_sets: DataFrame, min_entities: int) -> DataFrame:
    """Replace entities unique to one core project with null, and drop sets that have no shared entities.

    Neighbours never share a masked entity, so only the count matters, and otherwise identical sets collapse into
    one profile. The remaining entities are encoded as integers, which are cheaper to shuffle and compare.
    """
    eligible = store(
        _filter_eligible_sets(entity_sets, min_entities).select(
            "application_id", "core_project_num", "entities"
        )
    )
    exploded = eligible.selectExpr(
        "application_id",
        "core_project_num",
        "size(entities) AS n",
        "explode(entities) AS item",
    )
    shared_flags = exploded.groupBy("item").agg(
        F.expr("min(core_project_num) != max(core_project_num) AS is_shared")
    )
    codes = with_position(store(shared_flags.filter("is_shared")), ["item"]).selectExpr(
        "item", "int(position) AS code"
    )
    grouped = lookup_join(exploded, codes, "item").groupBy(
        "application_id", "core_project_num", "n"
    )
    return grouped.agg(
        F.expr(
            "concat(sort_array(collect_list(code)), array_repeat(NULL, int(n - count(*)))) AS entities"
        )
    )


def _filter_eligible_sets(entity_sets: DataFrame, min_entities: int) -> DataFrame:
    return entity_sets.filter(
        f"core_project_num IS NOT NULL AND size(entities) >= {min_entities}"
    )


def _prune_candidates(
    candidates: DataFrame, profile_col: str, order: Order, k: int
) -> DataFrame:
    """Keep each profile's top ``2k`` candidates, with at most ``k`` from any one core project.

    An application excludes only its own core project, so no pruned candidate can be in any application's top ``k``.
    """
    top_per_core = top_rows(candidates, [profile_col, "neighbor_core"], order, k).drop(
        "rank"
    )
    return top_rows(top_per_core, [profile_col], order, 2 * k).drop("rank")


def _build_profiles(
    entity_sets: DataFrame, min_entities: int
) -> tuple[DataFrame, DataFrame]:
    """The rows ``application_id, profile, core``, and each profile's ``id, items, owner``.

    A profile is named after its first application, and has an owner if only one core project has it.
    """
    eligible = _filter_eligible_sets(entity_sets, min_entities)
    members = store(
        eligible.selectExpr(
            "application_id", "entities AS items", "core_project_num AS core"
        )
    )
    owner_expr = "if(min(core) = max(core), concat('core ', min(core)), NULL) AS owner"
    profiles = store(
        members.groupBy("items").agg(
            F.expr("min(application_id) AS id"), F.expr(owner_expr)
        )
    )
    applications = skew_join(members, profiles, "items").selectExpr(
        "application_id", "id AS profile", "core"
    )
    return store(applications), profiles


def _build_self_pairs(profiles: DataFrame) -> DataFrame:
    return profiles.selectExpr(
        "id AS id_a", "id AS id_b", "size(items) AS n_shared", "size(items) AS n_either"
    )
