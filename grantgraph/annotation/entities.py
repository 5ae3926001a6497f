"""Extract the normalized entities that applications mention. Every ``tagger`` here must be built from ``Lexicon.entities``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.annotation.lexicon import Lexicon, normalize_curies
from grantgraph.annotation.records import Records, filter_non_null_text
from grantgraph.annotation.tagger import Tagger
from grantgraph.functions.text import annotatable, surface_key
from grantgraph.operators.skew import skew_join


def entity_sets(
    projects: DataFrame,
    abstracts: DataFrame,
    tagger: Tagger,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return the sorted ``entities`` and the ``attributes`` of each titled application that mentions an entity.

    Titles and abstracts are tagged before they are grouped, so no text is shuffled to combine them. Set size is
    bounded by the lexicon, regardless of how many abstracts an application has.
    """
    titles = filter_non_null_text(
        projects, "project_title", *attributes
    ).withColumnRenamed("project_title", "mentions")
    annotatable_abstracts = abstracts.filter(annotatable(F.col("abstract_text")))
    texts = titles.unionByName(
        annotatable_abstracts.selectExpr(
            "application_id", "load_order", "abstract_text AS mentions"
        ),
        allowMissingColumns=True,
    )
    entity_mentions = tagger.tag(texts, ["mentions"], ["entity_id"]).selectExpr(
        "application_id",
        *attributes,
        "load_order IS NULL AS is_title",
        "explode_outer(array_distinct(mentions.entity_id)) AS entity_id",
    )
    per_application = entity_mentions.groupBy("application_id").agg(
        *(F.max(name).alias(name) for name in attributes),
        F.expr("sort_array(collect_set(entity_id)) AS entities"),
        F.expr("any(is_title) AS is_titled"),
    )
    return per_application.filter("is_titled AND size(entities) > 0").drop("is_titled")


def build_entity_sets(terms: DataFrame, prefixes: DataFrame, *keys: str) -> DataFrame:
    """Aggregate record terms into sorted ``entities`` by ``keys``, without tagging. Groups with no entities are omitted."""
    normalized = normalize_curies(terms, "raw_curie", prefixes).filter(
        "curie IS NOT NULL"
    )
    return normalized.groupBy(*keys).agg(
        F.expr("sort_array(collect_set(curie)) AS entities")
    )


def explode_entity_sets(entity_sets_df: DataFrame) -> DataFrame:
    """Explode entity sets into one row per application and ``entity_id``."""
    return entity_sets_df.withColumn("entity_id", F.explode("entities")).drop(
        "entities"
    )


def diff_entity_sets(old_sets: DataFrame, new_sets: DataFrame) -> DataFrame:
    """Return the application-entity links that were ``added`` or ``removed`` between two annotation runs."""
    old = old_sets.withColumnRenamed("entities", "old")
    new = new_sets.withColumnRenamed("entities", "new")
    added = "array_except(new, coalesce(old, array()))"
    removed = "array_except(old, coalesce(new, array()))"
    return (
        old.join(new, "application_id", "full")
        .selectExpr(
            "application_id",
            f"stack(2, 'added', {added}, 'removed', {removed}) AS (change, entities)",
        )
        .selectExpr("application_id", "explode(entities) AS entity_id", "change")
    )


def compute_keyword_agreement(
    entity_sets_df: DataFrame,
    keywords: DataFrame,
    lexicon: Lexicon,
    prefixes: DataFrame,
) -> DataFrame:
    """Compute per-entity precision and recall of the tagged entity sets against the same applications' keywords.

    ``keywords`` has one row per application to compare, with semicolon-separated ``pref_terms``. A keyword
    resolves to the top-ranked entity of the surface form that it matches in full.
    """
    keyword_terms = keywords.selectExpr(
        "application_id", "explode(split(pref_terms, ';')) AS piece"
    )
    keyword_terms = keyword_terms.select(
        "application_id", surface_key("piece").alias("surface_key")
    )
    keyword_entities = skew_join(
        keyword_terms, lexicon.entities(prefixes), "surface_key"
    ).filter("entity_id IS NOT NULL")
    tagged_entities = explode_entity_sets(
        entity_sets_df.join(keywords, "application_id", "left_semi")
    )
    link_keys = ("application_id", "entity_id")
    return (
        tagged_entities.selectExpr(*link_keys, "true AS by_tagger")
        .union(keyword_entities.selectExpr(*link_keys, "false"))
        .groupBy(*link_keys)
        .agg(
            F.expr("any(by_tagger) AS is_tagged"),
            F.expr("any(NOT by_tagger) AS is_keyword"),
        )
        .groupBy("entity_id")
        .agg(
            F.expr("count_if(is_tagged) AS n_tagged"),
            F.expr("count_if(is_keyword) AS n_keyword"),
            F.expr("count_if(is_tagged AND is_keyword) AS n_both"),
        )
        .selectExpr(
            "*",
            "try_divide(n_both, n_tagged) AS precision",
            "try_divide(n_both, n_keyword) AS recall",
        )
    )


def compute_annotation_coverage(records: Records, tagger: Tagger) -> DataFrame:
    """Count applications by fiscal year at each stage of the annotation funnel, from having a title to having an entity."""
    tagged = records.tagged(tagger, ["entity_id", "is_ambiguous"])
    tagged = tagged.withColumn(
        "mentions", F.concat("title_annotations", "abstract_annotations")
    )
    per_application = tagged.groupBy("application_id").agg(
        F.expr("any(load_order IS NOT NULL) AS has_abstract"),
        F.expr("any(annotatable) AS annotatable"),
        F.expr("any(array_max(mentions.entity_id) IS NOT NULL) AS has_entity"),
        F.expr("sum(size(mentions)) AS n_mentions"),
        F.expr("sum(size(array_remove(mentions.is_ambiguous, false))) AS n_ambiguous"),
    )
    all_applications = records.projects.select("application_id", "fy").join(
        per_application, "application_id", "left"
    )
    return all_applications.groupBy("fy").agg(
        F.expr("count(*) AS n_applications"),
        F.expr("count(n_mentions) AS n_titled"),
        F.expr("count_if(has_abstract) AS n_with_abstract"),
        F.expr("count_if(annotatable) AS n_annotatable"),
        F.expr("count_if(has_entity) AS n_with_entity"),
        F.expr("coalesce(sum(n_mentions), 0) AS n_mentions"),
        F.expr("coalesce(sum(n_ambiguous), 0) AS n_ambiguous"),
    )
