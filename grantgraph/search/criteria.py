"""Search criteria as Spark predicates.

Criteria are combined with AND, and a list matches any of its values. ``None`` and empty lists are ignored, nulls in
the data never match, and an unknown criterion raises an error. A list can have any length or be a single-column
DataFrame; an empty DataFrame matches nothing. ``matching_projects`` and ``matching_publications`` apply long lists and
DataFrames as joins, using an n-gram index for substring matches on names.
"""

import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.skew import lookup_join, skew_join
from grantgraph.operators.substrings import substring_join
from grantgraph.schemas import PROJECT_RESULT

Criteria = Mapping[str, Any]

# Longer lists use a join, which is faster than building and planning a literal for each value.
_MAX_LITERAL_VALUES = 500
# Substrings have a lower limit because, unlike exact values, each one is compared with every record.
_MAX_LITERAL_SUBSTRINGS = 50


@dataclass(frozen=True)
class ListCriterion:
    """Compares a field, or the elements of an array, with a list of requested values."""

    field: str
    is_array: bool = False
    ignore_case: bool = False
    substring: bool = False

    def __call__(self, requested: Any) -> Column:
        """Build a predicate that is true when a record matches any requested value."""
        targets = [
            F.lower(F.lit(value)) if self.ignore_case else value
            for value in self._distinct(requested)
        ]

        def matches(value: Column) -> Column:
            value = F.lower(value) if self.ignore_case else value
            return (
                reduce(operator.or_, map(value.contains, targets))
                if self.substring
                else value.isin(targets)
            )

        return (
            F.exists(F.expr(self.field), matches)
            if self.is_array
            else matches(F.expr(self.field))
        )

    @property
    def is_exact(self) -> bool:
        """Whether this is a case-sensitive equality check on a scalar field."""
        return not (self.is_array or self.ignore_case or self.substring)

    @property
    def can_match_several(self) -> bool:
        """Whether one record can match multiple requested values."""
        return self.is_array or self.substring

    def needs_join(self, requested: Any) -> bool:
        """Return whether the values are a DataFrame or too numerous to inline as literals."""
        limit = _MAX_LITERAL_SUBSTRINGS if self.substring else _MAX_LITERAL_VALUES
        return isinstance(requested, DataFrame) or (
            _is_collection(requested) and len(requested) > limit
        )

    def joined(self, records: DataFrame, requested: DataFrame | Iterable) -> DataFrame:
        """Return the records that match any value, with the number of distinct values matched as ``_n_matched``.

        Substring and array matches are computed once per distinct field value, then joined back to the records.
        """
        if not self.can_match_several:
            keyed, targets = self._comparable(
                records.withColumn("_value", F.expr(self.field)), requested
            )
            return skew_join(keyed, targets, "_value", "left_semi").selectExpr(
                *records.columns, "1 AS _n_matched"
            )
        grouped = self.matched_values(records, requested, self.field).groupBy(
            F.col("owner").alias("_field")
        )
        counts = grouped.agg(F.expr("int(count(*)) AS _n_matched"))
        return lookup_join(
            records.withColumn("_field", F.expr(self.field)), counts, "_field"
        ).drop("_field")

    def matched_values(
        self, records: DataFrame, requested: DataFrame | Iterable, key_expr: str
    ) -> DataFrame:
        """Return distinct pairs of ``owner`` (the SQL ``key_expr`` of a record) and the ``list_value`` it matches."""
        value = f"explode({self.field})" if self.is_array else self.field
        values, targets = self._comparable(
            records.selectExpr(f"{key_expr} AS owner", f"{value} AS _value"), requested
        )
        pairs = (
            substring_join(values.select("_value"), targets)
            if self.substring
            else targets.select("_value", "_value")
        )
        matches = skew_join(
            values.dropna().distinct(), pairs.toDF("_value", "list_value"), "_value"
        ).drop("_value")
        return matches.distinct() if self.is_array else matches

    def n_matched(self, requested: Any) -> Column:
        """Count the distinct values that a record matches, assuming it matches at least one."""
        if not self.can_match_several:
            return F.lit(1)
        return F.size(
            F.filter(
                F.array(*(self([value]) for value in self._distinct(requested))),
                lambda x: x,
            )
        )

    def _comparable(
        self, df: DataFrame, requested: DataFrame | Iterable
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``df`` and the distinct requested values, with ``_value`` normalized to a common type and case."""
        if not isinstance(requested, DataFrame):
            requested = df.sparkSession.createDataFrame(
                pa.table({"value": list(requested)})
            )
        value = F.col("_value").cast(
            df.select("_value").union(requested).schema[0].dataType
        )
        value = F.lower(value) if self.ignore_case else value
        return (
            df.withColumn("_value", value),
            requested.toDF("_value").select(value.alias("_value")).distinct(),
        )

    def _distinct(self, requested: Any) -> list:
        values = requested if _is_collection(requested) else [requested]
        return list(
            dict.fromkeys(
                value.lower() if self.ignore_case and value else value
                for value in values
            )
        )


@dataclass(frozen=True)
class RangeCriterion:
    """An inclusive range filter. Bounds are a pair or a mapping keyed by ``ends``, and either bound is optional."""

    field: str
    parse: Callable[[str], Any] = date.fromisoformat
    ends: tuple[str, str] = ("from_date", "to_date")

    def __call__(self, bounds: Any) -> Column:
        if isinstance(bounds, Mapping):
            _validate_names(bounds, self.ends, "bound")
            bounds = [bounds.get(key) for key in self.ends]
        return _all_of(
            compare(
                F.col(self.field),
                self.parse(bound) if isinstance(bound, str) else bound,
            )
            for compare, bound in zip((operator.ge, operator.le), bounds, strict=True)
            if bound is not None
        )


def _flag_filter(condition: str, filters_when: bool = True) -> Callable[[bool], Column]:
    return lambda value: (
        F.expr(condition) if bool(value) == filters_when else F.lit(True)
    )


def _project_num_parts_filter(parts: Mapping[str, str]) -> Column:
    _validate_names(
        parts,
        PROJECT_RESULT["project_num_split"].dataType.names,
        "part of a project number",
    )
    return _all_of(
        F.col(f"project_num_split.{name}") == value
        for name, value in parts.items()
        if value is not None
    )


_ADMIN_AGENCY_FILTER = ListCriterion("agency_ic_admin.code")
_FUNDING_AGENCY_FILTER = ListCriterion("agency_ic_fundings.code", is_array=True)
_ANY_AGENCY_FILTER = ListCriterion(
    "concat(array(agency_ic_admin.code), coalesce(agency_ic_fundings.code, array()))",
    is_array=True,
)

PROJECT_FILTERS: dict[str, Callable[[Any], Column]] = {
    # The award
    "appl_ids": ListCriterion("appl_id"),
    "project_nums": ListCriterion("project_num"),
    "project_num_split": _project_num_parts_filter,
    "fiscal_years": ListCriterion("fiscal_year"),
    "activity_codes": ListCriterion("activity_code"),
    "award_types": ListCriterion("award_type"),
    "funding_mechanism": ListCriterion("funding_mechanism"),
    "opportunity_numbers": ListCriterion("opportunity_number"),
    # The funded organization
    "org_names": ListCriterion("organization.name", ignore_case=True, substring=True),
    "org_names_exact_match": ListCriterion("organization.name", ignore_case=True),
    "org_cities": ListCriterion("organization.city", ignore_case=True),
    "org_states": ListCriterion("organization.state", ignore_case=True),
    "org_countries": ListCriterion("organization.country", ignore_case=True),
    "dept_types": ListCriterion("organization.department", ignore_case=True),
    "organization_type": ListCriterion("organization_type", ignore_case=True),
    "cong_dists": ListCriterion("cong_dist", ignore_case=True),
    # People
    "pi_profile_ids": ListCriterion(
        "principal_investigators.profile_id", is_array=True
    ),
    "pi_names": ListCriterion(
        "principal_investigators.full_name",
        is_array=True,
        ignore_case=True,
        substring=True,
    ),
    "po_names": ListCriterion(
        "program_officers.full_name", is_array=True, ignore_case=True, substring=True
    ),
    # Institutes and tags
    "agencies": _ANY_AGENCY_FILTER,
    "spending_categories": ListCriterion("spending_categories_desc", is_array=True),
    "covid_response": ListCriterion("covid_response", is_array=True),
    # Ranges
    "project_start_date": RangeCriterion("project_start_date"),
    "project_end_date": RangeCriterion("project_end_date"),
    "award_notice_date": RangeCriterion("award_notice_date"),
    "date_added": RangeCriterion("date_added"),
    "award_amount_range": RangeCriterion(
        "award_amount", int, ("min_amount", "max_amount")
    ),
    # Flags
    "include_active_projects": _flag_filter("is_active = false", filters_when=False),
    "exclude_subprojects": _flag_filter("subproject_id IS NULL"),
    "sub_project_only": _flag_filter("subproject_id IS NOT NULL"),
    "multi_pi_only": _flag_filter("size(principal_investigators) > 1"),
    "newly_added_projects_only": _flag_filter("is_new = true"),
}
# Options that add no filter of their own: two select the agency role, and one controls the sort order.
PROJECT_OPTIONS = ("is_agency_admin", "is_agency_funding", "use_relevance")

PUBLICATION_FILTERS = {
    "application_ids": ListCriterion("appl_id"),
    "pmids": ListCriterion("pmid"),
    "core_proj_nums": ListCriterion("core_project_num"),
}


def matching_projects(records: DataFrame, criteria: Criteria) -> DataFrame:
    """Return the project records that match all criteria."""
    return _apply_criteria(records, _resolve_project_criteria(criteria)).drop("_score")


def score_projects(records: DataFrame, criteria: Criteria) -> DataFrame:
    """Return the matching project records with a ``score`` that counts the list values each one matches."""
    filters = _resolve_project_criteria(criteria)
    inlined = [
        (c, value)
        for c, value in filters
        if isinstance(c, ListCriterion) and not c.needs_join(value)
    ]
    score = sum((c.n_matched(value) for c, value in inlined), F.col("_score"))
    return _apply_criteria(records, filters).withColumn("score", score).drop("_score")


def matching_publications(records: DataFrame, criteria: Criteria) -> DataFrame:
    """Return the publication records that match all criteria."""
    _validate_names(criteria, PUBLICATION_FILTERS, "criterion")
    filters = [
        (PUBLICATION_FILTERS[name], value)
        for name, value in criteria.items()
        if _is_provided(value)
    ]
    return _apply_criteria(records, filters).drop("_score")


def build_project_filter(criteria: Criteria) -> Column:
    """Combine all project criteria into one predicate. DataFrame values are not supported."""
    return _all_of(
        criterion(value) for criterion, value in _resolve_project_criteria(criteria)
    )


def pushable_filter(criteria: Criteria) -> Column:
    """Build the subset of ``build_project_filter`` that supports predicate pushdown: field-to-literal comparisons."""
    filters = _resolve_project_criteria(
        {name: value for name, value in criteria.items() if name != "multi_pi_only"}
    )
    return _all_of(
        c(value)
        for c, value in filters
        if not isinstance(c, ListCriterion) or c.is_exact
    )


def _apply_criteria(
    records: DataFrame, filters: list[tuple[Callable[[Any], Column], Any]]
) -> DataFrame:
    """Apply the predicates first, then the join-based criteria, summing the joins' match counts in ``_score``."""
    matches = records.filter(
        _all_of(c(value) for c, value in filters if not _needs_join(c, value))
    )
    matches = matches.withColumn("_score", F.lit(0))
    for criterion, value in filters:
        if _needs_join(criterion, value):
            matches = criterion.joined(matches, value).selectExpr(
                *records.columns, "_score + _n_matched AS _score"
            )
    return matches


def _needs_join(criterion: Callable[[Any], Column], value: Any) -> bool:
    return isinstance(criterion, ListCriterion) and criterion.needs_join(value)


def _resolve_project_criteria(
    criteria: Criteria,
) -> list[tuple[Callable[[Any], Column], Any]]:
    _validate_names(criteria, [*PROJECT_FILTERS, *PROJECT_OPTIONS], "criterion")
    filters = dict(PROJECT_FILTERS)
    if bool(criteria.get("is_agency_admin")) != bool(criteria.get("is_agency_funding")):
        filters["agencies"] = (
            _ADMIN_AGENCY_FILTER
            if criteria.get("is_agency_admin")
            else _FUNDING_AGENCY_FILTER
        )
    return [
        (filters[name], value)
        for name, value in criteria.items()
        if name in filters and _is_provided(value)
    ]


def _is_collection(value: Any) -> bool:
    return isinstance(value, Iterable) and not isinstance(value, str)


def _is_provided(value: Any) -> bool:
    return len(value) > 0 if _is_collection(value) else value is not None


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def _validate_names(names: Iterable[str], allowed: Iterable[str], label: str) -> None:
    unknown = sorted(set(names) - set(allowed))
    if unknown:
        raise ValueError(f"Unknown {label}: {', '.join(unknown)}")
