"""Jobs that find and ground entities in project texts.

Set ``records_dir`` to the output of ``bucket_project_texts`` to join titles and abstracts without a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph import stages
from grantgraph.annotation import entities, records
from grantgraph.annotation.bucketed import save_bucketed
from grantgraph.annotation.lexicon import Lexicon, count_curie_spellings
from grantgraph.annotation.saved import SavedAnnotations, describe_refresh
from grantgraph.annotation.tagger import Tagger
from grantgraph.functions.mentions import all_mentions, top_terms
from grantgraph.ingest.current import current_projects
from grantgraph.plans.warehouse import Warehouse
from grantgraph.sources.folders import VersionedOutput, new_scratch_folder
from grantgraph.sources.text_files import read_annotations, write_annotations


def bucket_project_texts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Write projects and abstracts as co-bucketed tables and join them without a shuffle."""
    data = Warehouse(spark, data_dir)
    return save_bucketed(
        data.projects,
        data.abstracts,
        output_dir or new_scratch_folder(spark, "texts"),
        n_buckets,
    ).texts()


def project_texts(
    spark: SparkSession, data_dir: str, records_dir: str | None = None
) -> DataFrame:
    """Join applications that have a title to their abstracts, flagging the abstracts eligible for annotation."""
    return Warehouse(spark, data_dir, records_dir=records_dir).records.texts()


def find_mentions(
    spark: SparkSession, data_dir: str, records_dir: str | None = None
) -> DataFrame:
    """Find all spans in titles and abstracts that match a lexicon entity."""
    data = Warehouse(spark, data_dir, records_dir=records_dir)
    return records.find_mentions(data.records, data.lexicon)


def ground_mentions(
    spark: SparkSession, data_dir: str, records_dir: str | None = None
) -> DataFrame:
    """Return the ranked candidate lexicon entries for each mention."""
    data = Warehouse(spark, data_dir, records_dir=records_dir)
    return records.ground_mentions(data.records, data.lexicon)


def annotate_projects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    records_dir: str | None = None,
) -> DataFrame:
    """Annotate the stored projects, publish the result as JSON Lines, and return the published records."""
    data = Warehouse(spark, data_dir, records_dir=records_dir)
    with VersionedOutput(
        spark, output_dir or new_scratch_folder(spark, "annotations")
    ).publish() as version_dir:
        write_annotations(
            records.annotate_projects(data.records, data.lexicon), version_dir
        )
    return read_annotations(spark, version_dir)


def annotate_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and annotate the downloaded exports, and count the mentions and terms per annotation record."""
    data = Warehouse(spark, data_dir)
    staged_dir = output_dir or new_scratch_folder(spark, "staged")
    terms = top_terms(
        all_mentions(F.col("title_annotations"), F.col("abstract_annotations"))
    )
    return stages.annotate_exports(
        spark, data["export_files"], staged_dir, data.lexicon
    ).select(
        *records.RECORD_KEY,
        F.size("title_annotations").alias("n_title_mentions"),
        F.size("abstract_annotations").alias("n_abstract_mentions"),
        F.size(
            F.array_distinct(
                F.transform(terms, lambda term: term.dropFields("entry_name"))
            )
        ).alias("n_terms"),
    )


def save_annotations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    records_dir: str | None = None,
) -> DataFrame:
    """Refresh saved annotations, tagging only new and changed records, and return record counts by action."""
    data = Warehouse(spark, data_dir, records_dir=records_dir)
    saved = SavedAnnotations(
        spark, output_dir or new_scratch_folder(spark, "annotations")
    )
    return (
        saved.refresh(data.records, data.lexicon)
        .groupBy("action")
        .agg(F.count("*").alias("n_records"))
    )


def refresh_annotations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2025
) -> DataFrame:
    """Snapshot the annotations from before ``year``, apply that year's files, and return the changes per record.

    The baseline snapshot is a separate table, so the job is idempotent: a rerun returns the same rows without
    tagging or writing anything.
    """
    data = Warehouse(spark, data_dir)
    output_root = output_dir or new_scratch_folder(spark, "annotations")
    saved = SavedAnnotations(spark, output_root)
    baseline = SavedAnnotations(spark, f"{output_root}/before_{year}")
    projects, abstracts = (
        data.lines(name).filter(F.col("file_year") < year)
        for name in ("projects", "abstracts")
    )
    baseline.start_from(saved)
    baseline.refresh(
        records.Records(current_projects(projects), abstracts), data.lexicon
    )
    saved.start_from(baseline)
    saved.refresh(data.records, data.lexicon)
    return describe_refresh(
        saved.actions_since(baseline),
        baseline.read(),
        saved.read(),
        data["curie_prefixes"],
    )


def normalize_curies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every lexicon identifier to reveal collisions and identifiers with no canonical form."""
    data = Warehouse(spark, data_dir)
    return count_curie_spellings(data["lexicon"], data["curie_prefixes"])


def annotation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications that pass each annotation step, by fiscal year."""
    data = Warehouse(spark, data_dir)
    return entities.compute_annotation_coverage(data.records, data.entity_tagger)


def evaluate_entity_tagging(
    spark: SparkSession, data_dir: str, annotations_dir: str | None = None
) -> DataFrame:
    """Compute per-entity precision and recall against the search service's keywords for the same applications."""
    data = Warehouse(spark, data_dir, annotations_dir)
    keywords = (
        data["project_records"]
        .selectExpr("appl_id AS application_id", "pref_terms")
        .dropna()
    )
    reference_keywords = keywords.join(
        records.filter_non_null_text(data.projects, "project_title"),
        "application_id",
        "left_semi",
    )
    return entities.compute_keyword_agreement(
        data.entity_sets(),
        reference_keywords,
        Lexicon(data["lexicon"]),
        data["curie_prefixes"],
    )


def lexicon_update_impact(
    spark: SparkSession, data_dir: str, vocabulary: str = "prox"
) -> DataFrame:
    """Return the application-entity links added or removed by including ``vocabulary`` in the lexicon."""
    data = Warehouse(spark, data_dir)
    baseline_lexicon = Lexicon(
        data["lexicon"].filter(F.lower("db") != vocabulary.lower()), data["stopwords"]
    )
    baseline_sets = entities.entity_sets(
        data.projects,
        data.abstracts,
        Tagger(baseline_lexicon.entities(data["curie_prefixes"])),
    )
    return entities.diff_entity_sets(baseline_sets, data.entity_sets())
