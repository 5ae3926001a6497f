"""Explicit schema definitions. The library never infers a schema from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_struct(*parts: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``parts``, followed by the named nullable ``fields``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def texts(*names: str) -> StructType:
    """Build a struct of string fields with the given names."""
    return build_struct(**dict.fromkeys(names, STRING))


def dates_as_strings(schema: StructType) -> StructType:
    """Return ``schema`` with its date columns typed as strings, as they appear in the raw exports."""
    return build_struct(
        **{
            field.name: STRING if field.dataType == DATE else field.dataType
            for field in schema
        }
    )


# Schemas for the five kinds of export file.
PROJECT_SCHEMA = build_struct(
    application_id=LONG,
    core_project_num=STRING,
    project_title=STRING,
    activity=STRING,
    administering_ic=STRING,
    application_type=STRING,
    fy=INT,
    project_start=DATE,
    project_end=DATE,
    budget_start=DATE,
    budget_end=DATE,
    award_notice_date=DATE,
    total_cost=LONG,
    direct_cost_amt=LONG,
    org_name=STRING,
    org_city=STRING,
    org_state=STRING,
    org_country=STRING,
    org_dept=STRING,
    org_district=STRING,
    pi_ids=STRING,
    pi_names=STRING,
)
ABSTRACT_SCHEMA = build_struct(application_id=LONG, abstract_text=STRING)
PUBLINK_SCHEMA = build_struct(pmid=LONG, project_number=STRING)
PATENT_SCHEMA = texts("patent_id", "patent_title", "project_id", "patent_org_name")
TRIAL_SCHEMA = texts("nct_id", "study", "core_project_number", "study_status")
# All columns of an export record as name/value pairs, regardless of the source file's schema.
SOURCE_COLUMNS = ArrayType(texts("column_name", "value"))

# Schemas for search service records.
_INSTITUTE = texts("code", "name")
PROJECT_RESULT = build_struct(
    appl_id=LONG,
    award_amount=LONG,
    direct_cost_amt=LONG,
    indirect_cost_amt=LONG,
    fiscal_year=INT,
    is_active=BOOLEAN,
    is_new=BOOLEAN,
    award_notice_date=DATE,
    budget_start=DATE,
    budget_end=DATE,
    project_start_date=DATE,
    project_end_date=DATE,
    date_added=DATE,
    activity_code=STRING,
    award_type=STRING,
    cfda_code=STRING,
    core_project_num=STRING,
    opportunity_number=STRING,
    project_num=STRING,
    funding_mechanism=STRING,
    phr_text=STRING,
    pref_terms=STRING,
    project_title=STRING,
    project_serial_num=STRING,
    subproject_id=STRING,
    abstract_text=STRING,
    agency_code=STRING,
    project_detail_url=STRING,
    organization_type=STRING,
    spending_categories_desc=ArrayType(STRING),
    agency_ic_admin=_INSTITUTE,
    agency_ic_fundings=ArrayType(_INSTITUTE),
    organization=texts(
        "name",
        "city",
        "state",
        "zip",
        "country",
        "department",
        "duns",
        "uei",
        "ipf",
        "fips",
    ),
    project_num_split=texts(
        "appl_type_code",
        "activity_code",
        "ic_code",
        "serial_num",
        "support_year",
        "suffix_code",
    ),
    full_study_section=texts(
        "srg_code",
        "srg_flex",
        "sra_designator_code",
        "sra_flex_code",
        "group_code",
        "name",
    ),
)
# Searchable fields that are excluded from responses and extracts.
PROJECT_SEARCH_ONLY = build_struct(
    principal_investigators=ArrayType(build_struct(profile_id=LONG, full_name=STRING)),
    program_officers=ArrayType(texts("full_name")),
    cong_dist=STRING,
    covid_response=ArrayType(STRING),
)
PUBLICATION_RESULT = build_struct(core_project_num=STRING, pmid=LONG, appl_id=LONG)

# Schema for one line of an annotation file.
MATCH = build_struct(term=texts("db", "id", "entry_name"), score=DOUBLE)
MENTION = build_struct(text=STRING, start=INT, end=INT, matches=ArrayType(MATCH))
ANNOTATION = build_struct(
    application_id=LONG,
    record_no=INT,
    title_annotations=ArrayType(MENTION),
    abstract_annotations=ArrayType(MENTION),
)

# Schemas for the Parquet tables in a data folder.
TABLE_SCHEMAS = {
    "projects": build_struct(
        build_struct(row_no=LONG, file_year=INT), dates_as_strings(PROJECT_SCHEMA)
    ),
    "abstracts": build_struct(
        build_struct(row_no=LONG, file_year=INT), ABSTRACT_SCHEMA
    ),
    "publinks": build_struct(PUBLINK_SCHEMA, file_year=INT),
    "patents": build_struct(
        build_struct(row_no=LONG, snapshot_epoch=LONG), PATENT_SCHEMA
    ),
    "trials": build_struct(
        build_struct(row_no=LONG, snapshot_epoch=LONG), TRIAL_SCHEMA
    ),
    "export_files": build_struct(
        file_path=STRING, modified_at=TIMESTAMP, content=BinaryType()
    ),
    "project_records": build_struct(PROJECT_RESULT, PROJECT_SEARCH_ONLY),
    "search_calls": build_struct(
        call_id=LONG,
        called_at=TIMESTAMP,
        endpoint=STRING,
        payload=STRING,
        http_status=INT,
        body=STRING,
    ),
    "sense_labels": build_struct(
        label_id=LONG, application_id=LONG, surface=STRING, db=STRING, id=STRING
    ),
    "lexicon": build_struct(texts("surface", "db", "id", "entry_name"), weight=DOUBLE),
    "lexicon_status": texts("surface", "db", "id", "status"),
    "curie_prefixes": texts("synonym", "prefix", "embedded_prefix"),
    "stopwords": texts("word"),
}
