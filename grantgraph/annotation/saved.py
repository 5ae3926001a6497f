"""Incremental annotation: keep saved annotations in sync with the corpus by tagging only new and changed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.annotation.entities import build_entity_sets
from grantgraph.annotation.lexicon import Lexicon
from grantgraph.annotation.records import RECORD_KEY, Records, extract_record_terms
from grantgraph.annotation.tagger import Tagger
from grantgraph.ingest.current import conform_to_schema
from grantgraph.operators.lineage import store_with_metrics
from grantgraph.operators.ranking import last_rows
from grantgraph.operators.skew import lookup_join
from grantgraph.schemas import ANNOTATION, LONG, MENTION, STRING, build_struct
from grantgraph.sources.batch_tables import UpsertTable
from grantgraph.sources.folders import VersionedOutput, exists
from grantgraph.sources.text_files import read_annotations

# The fingerprint covers a record's texts and the lexicon. A row with a null fingerprint is a tombstone.
_SAVED_ANNOTATION_SCHEMA = build_struct(ANNOTATION, fingerprint=STRING, batch_no=LONG)


class SavedAnnotations:
    """A persisted table with the annotation of every record. A refresh upserts only the changed rows."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = UpsertTable(
            spark,
            table_dir,
            _SAVED_ANNOTATION_SCHEMA,
            lambda df: last_rows(df, RECORD_KEY, ["batch_no"]),
        )

    def read(self) -> DataFrame:
        """Return the annotations as of the last refresh."""
        return self._live_rows().select(*ANNOTATION.names)

    def refresh(self, records: Records, lexicon: Lexicon) -> DataFrame:
        """Update the table to match a full annotation of ``records``, and return the ``action`` taken on each record.

        Only ``added`` and ``changed`` records are tagged; the others are ``kept`` or ``removed``. Changing the
        lexicon invalidates every record. A refresh with no changes writes nothing to an existing table.
        """
        fingerprint = F.sha2(
            F.concat_ws(" ", "digest", F.lit(str(lexicon.fingerprint()))), 256
        )
        actions, counts = store_with_metrics(
            self._actions(
                records.digests().withColumn("fingerprint", fingerprint).drop("digest")
            ),
            stale="count_if(action IN ('added', 'changed'))",
            removed="count_if(action = 'removed')",
        )

        changes = conform_to_schema(
            actions.filter("action = 'removed'"), _SAVED_ANNOTATION_SCHEMA
        )
        if counts["stale"]:
            tagged = _annotate_stale_records(
                actions.filter("action IN ('added', 'changed')"), records, lexicon
            )
            changes = changes.union(conform_to_schema(tagged, _SAVED_ANNOTATION_SCHEMA))
        batches = self.table.batch_numbers()
        if any(counts.values()) or not batches:
            batch_no = max(batches, default=-1) + 1
            self.table.add_merged(
                changes.withColumn("batch_no", F.lit(batch_no).cast(LONG)), batch_no
            )
        return actions.select(*RECORD_KEY, "action")

    def start_from(self, source: "SavedAnnotations") -> None:
        """Seed this table from ``source`` if it has no batches yet, so that a refresh tags only the difference."""
        if source.table.batch_numbers() and not self.table.batch_numbers():
            self.table.add_merged(
                source._live_rows().withColumn("batch_no", F.lit(0).cast(LONG)), 0
            )

    def actions_since(self, previous: "SavedAnnotations") -> DataFrame:
        """Return the ``action`` that describes each record's change from ``previous`` to this table."""
        return previous._actions(
            self._live_rows().select(*RECORD_KEY, "fingerprint")
        ).drop("fingerprint")

    def _actions(self, incoming: DataFrame) -> DataFrame:
        """Compare saved and ``incoming`` fingerprints, and return the required ``action`` for each record on either side."""
        saved = self._live_rows().selectExpr(*RECORD_KEY, "fingerprint AS saved")
        action = """CASE WHEN saved IS NULL THEN 'added' WHEN fingerprint IS NULL THEN 'removed'
                         WHEN saved = fingerprint THEN 'kept' ELSE 'changed' END AS action"""
        return incoming.join(saved, list(RECORD_KEY), "full").selectExpr(
            *incoming.columns, action
        )

    def _live_rows(self) -> DataFrame:
        return self.table.read().filter("fingerprint IS NOT NULL")


def read_saved_annotations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read annotations from a ``SavedAnnotations`` table, versioned output, staged data, or plain text files."""
    saved = SavedAnnotations(spark, input_dir)
    if saved.table.batch_numbers():
        return saved.read()
    input_dir = VersionedOutput(spark, input_dir).latest() or input_dir
    return read_annotations(
        spark,
        (
            f"{input_dir}/annotations"
            if exists(spark, f"{input_dir}/annotations")
            else input_dir
        ),
    )


def describe_refresh(
    actions: DataFrame, before: DataFrame, after: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Return each record's action, its mention and entity counts after a refresh, and counts of entities gained and lost."""

    def extract_entities(annotations: DataFrame, output_col: str) -> DataFrame:
        return build_entity_sets(
            extract_record_terms(annotations), prefixes, *RECORD_KEY
        ).withColumnRenamed("entities", output_col)

    mention_counts = after.selectExpr(
        *RECORD_KEY,
        "size(title_annotations) + size(abstract_annotations) AS n_mentions",
    )
    for df in (
        mention_counts,
        extract_entities(before, "old"),
        extract_entities(after, "new"),
    ):
        actions = actions.join(df, list(RECORD_KEY), "left")
    return actions.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("old", "new")}
    ).selectExpr(
        *(
            *RECORD_KEY,
            "action",
            "coalesce(n_mentions, 0) AS n_mentions",
            "size(new) AS n_entities",
        ),
        *(
            "size(array_except(new, old)) AS n_gained",
            "size(array_except(old, new)) AS n_lost",
        ),
    )


def _annotate_stale_records(
    stale: DataFrame, records: Records, lexicon: Lexicon
) -> DataFrame:
    """Tag only the texts of the ``stale`` records, and join the annotations back on application id and ``load_order``."""
    join_keys = ["application_id", "load_order"]
    projects = lookup_join(
        records.projects,
        stale.select("application_id").distinct(),
        "application_id",
        "left_semi",
    )
    abstracts = lookup_join(
        records.abstracts, stale.select(*join_keys), join_keys, "left_semi"
    )
    tagged = Records(projects, abstracts, records.task_rows).tagged(
        Tagger(lexicon.matches()), MENTION.names
    )
    # Use a struct key for a null-safe join, since load_order is null for records without an abstract.
    annotations = tagged.select(
        F.struct(*join_keys).alias("line"), "title_annotations", "abstract_annotations"
    )
    return stale.withColumn("line", F.struct(*join_keys)).join(annotations, "line")
