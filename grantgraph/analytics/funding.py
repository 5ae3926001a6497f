"""Funding aggregation and attribution. ``projects`` always has one row per application."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantgraph.operators.skew import skew_join

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def get_distinct_publication_links(publinks: DataFrame) -> DataFrame:
    """The distinct links ``core_project_num, pmid`` that have both ends."""
    return (
        publinks.selectExpr("project_number AS core_project_num", "pmid")
        .dropna()
        .distinct()
    )


def funding_rollup(projects: DataFrame) -> DataFrame:
    """Roll up awards by institute, fiscal year and activity. ``level`` is the row's number of grouping columns."""
    group_cols = ("administering_ic", "fy", "activity")
    totals = projects.rollup(*group_cols).agg(
        F.expr(f"{len(group_cols)} - bit_count(grouping_id()) AS level"),
        F.expr("count(*) AS n_applications"),
        F.expr("count(DISTINCT core_project_num) AS n_core_projects"),
        F.expr("sum(total_cost) AS total_cost"),
        F.expr("avg(total_cost) AS mean_cost"),
    )
    return totals.select("level", *totals.drop("level").columns)


def estimate_cost_quantiles(projects: DataFrame) -> DataFrame:
    """Estimate quantiles of non-null costs by activity and fiscal year, using sketches that merge across tasks."""
    estimates = F.percentile_approx(
        "total_cost", list(QUANTILES.values()), QUANTILE_ACCURACY
    ).alias("costs")
    groups = (
        projects.filter("total_cost IS NOT NULL")
        .groupBy("activity", "fy")
        .agg(F.expr("count(*) AS n"), estimates)
    )
    return groups.selectExpr(
        "activity",
        "fy",
        "n",
        *(f"costs[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
    )


def funding_spells(projects: DataFrame) -> DataFrame:
    """Merge each core project's budget periods (as dates) into contiguous intervals, with the gap before each.

    Periods with the same start date are pre-aggregated, so a window partition has at most one row per calendar day.
    """
    periods = (
        projects.filter("core_project_num IS NOT NULL AND budget_start <= budget_end")
        .groupBy("core_project_num", "budget_start")
        .agg(
            F.expr("max(budget_end) AS budget_end"),
            F.expr("count(*) AS n"),
            F.expr("sum(total_cost) AS cost"),
        )
    )
    project_window = Window.partitionBy("core_project_num").orderBy("budget_start")
    max_previous_end = F.max("budget_end").over(
        project_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn("gap", F.datediff("budget_start", max_previous_end) - 1)
        .withColumn("spell", F.count_if(F.expr("gap > 0")).over(project_window))
        .groupBy("core_project_num", "spell")
        .agg(
            F.expr("min(budget_start) AS spell_start"),
            F.expr("max(budget_end) AS spell_end"),
            F.expr("sum(n) AS n_applications"),
            F.expr("coalesce(sum(cost), 0) AS total_cost"),
            F.expr("min_by(gap, budget_start) AS gap_days"),
        )
        .drop("spell")
    )


def allocate_publication_costs(projects: DataFrame, publinks: DataFrame) -> DataFrame:
    """Compute each publication's cost by splitting every core project's funding evenly among its publications."""
    links = get_distinct_publication_links(publinks)
    costs = projects.groupBy("core_project_num").agg(
        F.expr("coalesce(sum(total_cost), 0) AS cost")
    )
    project_totals = (
        links.groupBy("core_project_num").count().join(costs, "core_project_num")
    )
    return (
        skew_join(links, project_totals, "core_project_num")
        .groupBy("pmid")
        .agg(
            F.expr("count(*) AS n_core_projects"),
            F.expr("sum(cost / count) AS attributed_cost"),
        )
    )


def attribute_publications_to_awards(
    projects: DataFrame, publinks: DataFrame
) -> DataFrame:
    """As-of join each publication link to the latest award in or before the year the link first appeared.

    A core project's awards are deduplicated to one per fiscal year and collected into a small array, so the join
    does not fan out.
    """
    links = (
        publinks.dropna()
        .groupBy("pmid", "project_number")
        .agg(F.expr("min(file_year) AS publication_year"))
    )
    timelines = (
        projects.groupBy(F.expr("core_project_num AS project_number"), "fy")
        .agg(F.expr("min(application_id) AS application_id"))
        .groupBy("project_number")
        .agg(
            F.expr("collect_list(struct(fy, application_id)) AS awards"),
            F.expr("min(fy) AS first_fy"),
        )
    )
    effective_award = F.expr(
        "array_max(filter(awards, award -> award.fy <= publication_year))"
    )
    return (
        skew_join(links, timelines, "project_number")
        .withColumn("award", effective_award)
        .selectExpr(
            *links.columns,
            "award.application_id",
            "award.fy",
            "publication_year - first_fy AS lag_years",
        )
    )
