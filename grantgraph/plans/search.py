"""Jobs for saved searches, extracts and pending requests. For other criteria, use ``grantgraph.search``."""

from functools import partial, reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from grantgraph.operators.lineage import store_with_count
from grantgraph.plans.warehouse import Warehouse
from grantgraph.search import (
    criteria,
    extracts,
    paging,
    projects,
    publications,
    requests,
    rosters,
)
from grantgraph.sources.folders import new_scratch_folder


def search_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of recent research grants, excluding subprojects, sorted by ascending award amount."""
    return projects.search_projects(
        _read_project_records(spark, data_dir),
        include=[
            "ApplId",
            "ProjectNum",
            "FiscalYear",
            "award_amount",
            "ProjectTitle",
            "AbstractText",
        ],
        exclude=["abstract_text"],
        offset=5,
        limit=500,
        sort_field="award_amount",
        fiscal_years=range(2015, 2026),
        activity_codes=["R01", "R21", "U01"],
        org_states=[],
        exclude_subprojects=True,
    )


def search_publications(
    spark: SparkSession, data_dir: str, core_project: str = "P30KA00000007"
) -> DataFrame:
    """Return one page of a core project's publications."""
    records = Warehouse(spark, data_dir).publications
    return publications.search_publications(
        records, offset=59, limit=500, core_proj_nums=[core_project], pmids=[]
    )


def page_publications_by_cursor(
    spark: SparkSession, data_dir: str, pages: int = 3, start: float = 0.5
) -> DataFrame:
    """Fetch up to ``pages`` pages of publications by cursor, newest first, from the fractional offset ``start``."""
    records, n_records = store_with_count(Warehouse(spark, data_dir).publications)
    fetch_page = partial(
        publications.search_publications,
        records,
        limit=paging.MAX_PAGE_SIZE,
        sort_field="pmid",
        sort_order="desc",
    )
    return reduce(
        DataFrame.union,
        islice(paging.iter_pages(fetch_page, int(start * n_records)), pages),
    )


def search_by_roster(
    spark: SparkSession, data_dir: str, activity: str = "R01"
) -> DataFrame:
    """Find awards that share a person, organization or city with ``activity`` grants, and report what matched."""
    warehouse = Warehouse(spark, data_dir)
    criteria_tables = rosters.build_criteria_tables(
        warehouse.projects.filter(warehouse.projects["activity"] == activity)
    )
    return rosters.matches_by_value(warehouse["project_records"], criteria_tables)


def trace_cohort_publications(
    spark: SparkSession, data_dir: str, mechanism: str = "Research Grants"
) -> DataFrame:
    """Return the publications of a funding mechanism's projects, with every project linked to those publications."""
    cohort = criteria.matching_projects(
        _read_project_records(spark, data_dir), {"funding_mechanism": [mechanism]}
    )
    return publications.get_cohort_publications(
        Warehouse(spark, data_dir).publications, cohort.select("core_project_num")
    )


def search_by_award_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search projects by year, mechanism, award type, funding opportunity and project number components."""
    searches = {
        "codes": {
            "fiscal_years": [2022, 2023, 2024],
            "funding_mechanism": ["Research Grants", "Training"],
            "award_types": ["1", "5"],
        },
        "opportunity": {"opportunity_numbers": ["OPP-85-001", "OPP-20-001"]},
        "number_split": {
            "project_num_split": {
                "activity_code": "R01",
                "ic_code": "KA",
                "support_year": "01",
            }
        },
    }
    return projects.run_searches(
        _read_project_records(spark, data_dir), searches, "project_num"
    )


def search_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search projects by the location, type and name of the funded organization."""
    searches = {
        "place": {
            "org_cities": ["Port Velmar", "Dunsorrel"],
            "org_states": ["CA", "NY"],
            "org_countries": ["United States"],
        },
        "abroad": {"org_cities": ["São Brelino"]},
        "unit": {
            "dept_types": ["Medicine", "Genetics"],
            "organization_type": ["Higher Education"],
            "cong_dists": ["CA-01", "CA-06"],
        },
        "name": {"org_names": ["velmarrow", "children's"]},
        "exact_name": {"org_names_exact_match": ["University of Velmarrow"]},
    }
    return projects.run_searches(
        _read_project_records(spark, data_dir),
        searches,
        "organization.name AS org_name",
    )


def search_by_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search projects by investigator and program officer names."""
    searches = {
        "investigator": {"pi_names": ["müldrath", "o'kelvane"]},
        "officer": {"po_names": ["brusketh"]},
        "both": {"pi_names": ["tarvolen"], "po_names": ["tarvolen"]},
    }
    return projects.run_searches(
        _read_project_records(spark, data_dir), searches, "project_num"
    )


def search_by_agency_and_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search projects by administering and funding institute, spending category and emergency response."""
    agencies = ["KA", "VR"]
    searches = {
        "admin": {"agencies": agencies, "is_agency_admin": True},
        "funding": {"agencies": agencies, "is_agency_funding": True},
        "either_role": {"agencies": agencies},
        "categories": {"spending_categories": ["Aging", "Infection"]},
        "covid": {"covid_response": ["Regular", "Supplement B"]},
    }
    return projects.run_searches(
        _read_project_records(spark, data_dir),
        searches,
        "agency_ic_admin.code AS admin_code",
    )


def search_by_ranges_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search projects by date ranges, award amount and boolean flags."""
    searches = {
        "period": {
            "project_start_date": ("2010-01-01", "2020-07-01"),
            "project_end_date": (None, "2024-06-30"),
        },
        "notice": {
            "award_notice_date": ("2020-01-01", None),
            "date_added": (None, "2024-12-31"),
        },
        "amount": {"award_amount_range": (250_000, 500_000)},
        "past_teams": {
            "include_active_projects": False,
            "exclude_subprojects": True,
            "multi_pi_only": True,
        },
        "subprojects": {"sub_project_only": True},
        "newly_added": {"newly_added_projects_only": True},
    }
    return projects.run_searches(
        _read_project_records(spark, data_dir), searches, "project_num"
    )


def rank_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search projects by several categories and institutes, and rank all results by how many they match."""
    return projects.rank_by_relevance(
        _read_project_records(spark, data_dir),
        spending_categories=["Aging", "Tumor Biology", "Infection", "Genome Science"],
        agencies=["KA", "LU"],
    )


def search_projects_by_entity(
    spark: SparkSession, data_dir: str, query: str = "Velmorocyte and TRV-6"
) -> DataFrame:
    """Find applications that mention every entity in a free-text ``query``, matching on any synonym."""
    warehouse = Warehouse(spark, data_dir)
    return projects.search_by_entity(warehouse.records, query, warehouse.entity_tagger)


def extract_project_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the first pages of all project records to CSV, then read them back and return the main fields."""
    extract_df = extracts.extract_projects(
        _read_project_records(spark, data_dir),
        output_dir or new_scratch_folder(spark, "extract"),
    )
    return extract_df.selectExpr(
        *(
            "appl_id",
            "page",
            "position",
            "project_num",
            "project_title",
            "abstract_text",
        ),
        *("award_amount", "budget_start", "is_active"),
        "organization.name AS org_name",
        "array_size(agency_ic_fundings) AS n_fundings",
    )


def extract_publication_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the first pages of all publication records to CSV, then read them back."""
    records = Warehouse(spark, data_dir).publications
    return extracts.extract_publications(
        records, output_dir or new_scratch_folder(spark, "extract")
    )


def answer_project_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all pending project search requests, each with its own criteria and pagination."""
    return _process_pending_requests(
        _read_project_records(spark, data_dir), requests.PROJECTS, data_dir, output_dir
    )


def answer_publication_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all pending publication search requests, each with its own ID lists and pagination."""
    results = _process_pending_requests(
        Warehouse(spark, data_dir).publications,
        requests.PUBLICATIONS,
        data_dir,
        output_dir,
    )
    return results.select(
        "call_id", "position", "core_project_num", "pmid", "appl_id", "total"
    )


def _process_pending_requests(
    records: DataFrame,
    endpoint: requests.Endpoint,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    spark = records.sparkSession
    calls = Warehouse(spark, data_dir)["search_calls"]
    return requests.process_pending_calls(
        calls, records, endpoint, output_dir or new_scratch_folder(spark, "requests")
    )


def _read_project_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir)["project_records"]
