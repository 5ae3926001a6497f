"""Publications, patents and trials, counted per core project to avoid join fan-out across applications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.analytics.funding import get_distinct_publication_links
from grantgraph.functions.identifiers import EDGE_TYPES, PATENT, PUBLICATION, TRIAL
from grantgraph.operators.components import label_components
from grantgraph.operators.pairs import find_frequent_pairs
from grantgraph.operators.reach import count_reachable_items
from grantgraph.operators.skew import skew_join, ensure_parallelism

CORE_PROJECT_COL = "core_project_num"
OUTCOME_COUNTS = {"n_publications": PUBLICATION, "n_patents": PATENT, "n_trials": TRIAL}
# HyperLogLog (HLL) sketches use 2^12 registers: at most 4 KB, with a standard error of 1.6%.
SKETCH_BITS = 12

_INSTITUTE_YEAR_COLS = ("administering_ic", "fiscal_year")


def get_core_projects(projects: DataFrame) -> DataFrame:
    """Return the distinct non-null core project numbers."""
    return projects.select(CORE_PROJECT_COL).dropna().distinct()


def count_outcomes_by_owner(owner_projects: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``OUTCOME_COUNTS`` per owner. ``owner_projects`` must have distinct (owner, core project) rows."""
    return _pivot_outcome_counts(
        count_reachable_items(owner_projects, links, CORE_PROJECT_COL, "dst", ["type"])
    )


def core_project_outcomes(projects: DataFrame, links: DataFrame) -> DataFrame:
    """Summarize each core project's years, cost and distinct outcomes. ``links`` comes from ``outcome_links``."""
    funding = (
        projects.dropna(subset=CORE_PROJECT_COL)
        .groupBy(CORE_PROJECT_COL)
        .agg(
            F.expr("count(*) AS n_applications"),
            F.expr("min(fy) AS first_fy"),
            F.expr("max(fy) AS last_fy"),
            F.expr("sum(total_cost) AS total_cost"),
        )
    )
    outcomes = _pivot_outcome_counts(
        links.dropna()
        .groupBy(CORE_PROJECT_COL, "type")
        .agg(F.expr("count(DISTINCT dst) AS n_items"))
    )
    joined = funding.join(outcomes, CORE_PROJECT_COL, "left").fillna(
        0, list(OUTCOME_COUNTS)
    )
    return joined.withColumn(
        "cost_per_publication", F.try_divide("total_cost", "n_publications")
    )


def institute_publication_counts(projects: DataFrame, publinks: DataFrame) -> DataFrame:
    """Count titled applications with publications, distinct publications and edges per institute and fiscal year."""
    links = _select_publication_links(publinks)
    # Use a struct as the join key so that groups with a null institute or year still match in the final join.
    awards = _count_awards(projects).select(
        F.struct(*_INSTITUTE_YEAR_COLS).alias("group"),
        CORE_PROJECT_COL,
        "n_applications",
    )
    edge_counts = (
        skew_join(awards, links.groupBy(CORE_PROJECT_COL).count(), CORE_PROJECT_COL)
        .groupBy("group")
        .agg(
            F.expr("sum(n_applications) AS n_projects"),
            F.expr("sum(n_applications * count) AS n_edges"),
        )
    )
    publication_counts = count_reachable_items(
        awards.select("group", CORE_PROJECT_COL), links, CORE_PROJECT_COL, "pmid"
    )
    return edge_counts.join(publication_counts, "group").selectExpr(
        "group.*", "n_projects", "n_items AS n_publications", "n_edges"
    )


def build_publication_sketches(publinks: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of each core project's distinct publications. Sketches can be merged across projects."""
    return (
        _select_publication_links(publinks)
        .groupBy(CORE_PROJECT_COL)
        .agg(F.hll_sketch_agg("pmid", SKETCH_BITS).alias("sketch"))
    )


def build_institute_summaries(projects: DataFrame, publinks: DataFrame) -> DataFrame:
    """Build a bounded-size summary per institute and fiscal year: ``n_projects`` and a publication ``sketch``."""
    return (
        skew_join(
            _count_awards(projects),
            build_publication_sketches(publinks),
            CORE_PROJECT_COL,
        )
        .groupBy(*_INSTITUTE_YEAR_COLS)
        .agg(
            F.expr("sum(n_applications) AS n_projects"),
            F.expr("hll_union_agg(sketch) AS sketch"),
        )
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up any subset of summaries into estimates by institute and year (level 2), institute (1) and overall (0)."""
    totals = summaries.rollup(*_INSTITUTE_YEAR_COLS).agg(
        F.expr("2 - bit_count(grouping_id()) AS level"),
        F.expr("sum(n_projects) AS n_projects"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_publications"),
    )
    return totals.select("level", *_INSTITUTE_YEAR_COLS, "n_projects", "n_publications")


def find_cofunded_pairs(
    projects: DataFrame, publinks: DataFrame, min_shared: int = 2
) -> DataFrame:
    """Find core project pairs that share publications, with the Jaccard similarity of their publication sets."""
    links = skew_join(
        get_distinct_publication_links(publinks),
        get_core_projects(projects),
        CORE_PROJECT_COL,
        "left_semi",
    )
    return find_frequent_pairs(
        links.selectExpr("pmid AS group", f"{CORE_PROJECT_COL} AS item"), min_shared
    ).selectExpr(
        "a AS core_a",
        "b AS core_b",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) AS overlap",
    )


def find_research_components(projects: DataFrame, links: DataFrame) -> DataFrame:
    """Find connected components of core projects that share outcomes. Each outcome's hub is its minimum project id."""
    core_projects = get_core_projects(projects)
    matched_links = skew_join(
        ensure_parallelism(links.select(CORE_PROJECT_COL, "dst").dropna()),
        core_projects,
        CORE_PROJECT_COL,
        "left_semi",
    )
    hubs = (
        matched_links.groupBy("dst")
        .agg(F.min(CORE_PROJECT_COL).alias("a"), F.max(CORE_PROJECT_COL).alias("last"))
        .filter("a != last")
    )
    edges = (
        skew_join(matched_links, hubs, "dst")
        .selectExpr("a", f"{CORE_PROJECT_COL} AS b")
        .filter("a != b")
        .distinct()
    )
    return label_components(core_projects.toDF("node"), edges).toDF(
        CORE_PROJECT_COL, "component", "component_size"
    )


def _select_publication_links(publinks: DataFrame) -> DataFrame:
    return publinks.selectExpr(f"project_number AS {CORE_PROJECT_COL}", "pmid").dropna()


def _count_awards(projects: DataFrame) -> DataFrame:
    titled_projects = projects.filter("project_title IS NOT NULL").withColumnRenamed(
        "fy", "fiscal_year"
    )
    return titled_projects.groupBy(*_INSTITUTE_YEAR_COLS, CORE_PROJECT_COL).agg(
        F.expr("count(*) AS n_applications")
    )


def _pivot_outcome_counts(counts: DataFrame) -> DataFrame:
    """Pivot ``n_items`` by edge ``type`` into one column per outcome type."""
    agg_exprs = (
        f"sum(if(type = '{EDGE_TYPES[label]}', n_items, 0)) AS {name}"
        for name, label in OUTCOME_COUNTS.items()
    )
    return counts.groupBy(*counts.drop("type", "n_items").columns).agg(
        *map(F.expr, agg_exprs)
    )
