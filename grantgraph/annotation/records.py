"""Build records (titled applications joined to their abstracts) and extract their mentions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantgraph.annotation.lexicon import Lexicon
from grantgraph.annotation.tagger import Tagger
from grantgraph.functions.identifiers import raw_curie
from grantgraph.functions.mentions import all_mentions, top_terms
from grantgraph.functions.text import annotatable
from grantgraph.operators.lineage import store
from grantgraph.operators.ranking import with_position
from grantgraph.operators.skew import has_hot_key, has_enough_partitions, skew_join
from grantgraph.schemas import ANNOTATION, MENTION

RECORD_KEY = ("application_id", "record_no")
# Maximum number of abstracts per application to process in a single task.
TEXTS_PER_TASK = 10_000


def filter_non_null_text(df: DataFrame, text_col: str, *extra_cols: str) -> DataFrame:
    """Select the application id, ``text_col`` and ``extra_cols`` from rows whose text is not null."""
    return df.filter(f"{text_col} IS NOT NULL").select(
        "application_id", text_col, *extra_cols
    )


@dataclass(frozen=True)
class Records:
    """One record per titled application and abstract. An application with no abstracts has one title-only record.

    ``record_no`` numbers an application's abstracts from 1 by ``load_order``. Titles and abstracts are processed
    map-side, and only the results are shuffled for the join. ``is_bucketed`` means that both tables are
    co-bucketed with no skewed buckets, so the join needs no shuffle.
    """

    projects: DataFrame
    abstracts: DataFrame
    task_rows: int = TEXTS_PER_TASK
    is_bucketed: bool = False

    def texts(self) -> DataFrame:
        """Return each record's title and abstract, and whether the abstract is ``annotatable``."""
        is_annotatable = annotatable(F.col("abstract_text")).alias("annotatable")
        return self._paired(self._titles, self._bodies).select(
            *RECORD_KEY, "project_title", "abstract_text", is_annotatable
        )

    def tagged(
        self, tagger: Tagger, fields: Sequence[str], *attributes: str
    ) -> DataFrame:
        """Return each record's ``title_annotations`` and, if the abstract is ``annotatable``, its ``abstract_annotations``.

        Also includes the project's ``attributes`` and the abstract's ``load_order``, which is null if there is no abstract.
        """
        titled_projects = self.projects.filter("project_title IS NOT NULL")
        titles = titled_projects.selectExpr(
            "application_id", *attributes, "project_title AS title_annotations"
        )
        abstracts = self._bodies.withColumn(
            "annotatable", annotatable(F.col("abstract_text"))
        ).selectExpr(
            "application_id",
            "load_order",
            "annotatable",
            "if(annotatable, abstract_text, NULL) abstract_annotations",
        )
        # Tagging before the join saves nothing if it discards the bucketing, if the mentions include all their matches and
        # so are larger than the text, or if there are so few input files that the texts must be repartitioned anyway.
        if (
            self.is_bucketed
            or "matches" in fields
            or not has_enough_partitions(self.abstracts)
        ):
            joined = self._paired(titles, abstracts).fillna(False, "annotatable")
            return tagger.tag(
                joined, ["title_annotations", "abstract_annotations"], fields
            )
        joined = self._paired(
            tagger.tag(titles, ["title_annotations"], fields),
            tagger.tag(abstracts, ["abstract_annotations"], fields),
        )
        defaults = {"annotatable": F.lit(False), "abstract_annotations": F.array()}
        return joined.withColumns(
            {name: F.coalesce(name, default) for name, default in defaults.items()}
        )

    def digests(self) -> DataFrame:
        """Return each record's ``load_order`` and ``digest``, a content hash that identifies its title and abstract."""
        titles = self._titles.selectExpr(
            "application_id", "sha2(project_title, 256) AS title"
        )
        abstracts = self._bodies.selectExpr(
            "application_id", "load_order", "sha2(abstract_text, 256) AS body"
        )
        return self._paired(titles, abstracts).selectExpr(
            *RECORD_KEY, "load_order", "concat_ws('', title, body) digest"
        )

    @property
    def _titles(self) -> DataFrame:
        return filter_non_null_text(self.projects, "project_title")

    @property
    def _bodies(self) -> DataFrame:
        return filter_non_null_text(self.abstracts, "abstract_text", "load_order")

    @cached_property
    def _has_hot_application(self) -> bool:
        return not self.is_bucketed and has_hot_key(
            self.abstracts, "application_id", self.task_rows
        )

    def _paired(self, titles: DataFrame, abstracts: DataFrame) -> DataFrame:
        """Left-join titles to abstracts and assign ``record_no``. Both steps share one shuffle unless there is a hot key."""
        if self._has_hot_application:
            titles = store(titles)
            numbered = with_position(
                store(abstracts), ["load_order"], ["application_id"]
            )
            # Spark cannot split skewed partitions on the nullable side of an outer join, so build title-only records separately.
            title_only = titles.join(
                self._bodies.select("application_id").distinct(),
                "application_id",
                "left_anti",
            )
            joined = skew_join(numbered, titles, "application_id").unionByName(
                title_only, allowMissingColumns=True
            )
        else:
            position = (
                F.row_number().over(
                    Window.partitionBy("application_id").orderBy("load_order")
                )
                - 1
            )
            joined = titles.join(
                abstracts.withColumn("position", position), "application_id", "left"
            )
        return joined.withColumn(
            "record_no", F.expr("int(coalesce(position, 0) + 1)")
        ).drop("position")


def project_texts(
    projects: DataFrame, abstracts: DataFrame, task_rows: int = TEXTS_PER_TASK
) -> DataFrame:
    """Return ``Records.texts`` for the given projects and abstracts."""
    return Records(projects, abstracts, task_rows).texts()


def annotate_projects(records: Records, lexicon: Lexicon) -> DataFrame:
    """Return one nested annotation row per record, with every mention and all of its ranked matches."""
    return records.tagged(Tagger(lexicon.matches()), MENTION.names).select(
        *ANNOTATION.names
    )


def find_mentions(records: Records, lexicon: Lexicon) -> DataFrame:
    """Return one row per mention, with its record key, field, offsets, text and matched surface key."""
    tagged = records.tagged(
        Tagger(lexicon.keys()), ["start", "end", "text", "surface_key"]
    )
    return explode_mentions(tagged).withColumnsRenamed(
        {"start": "start_pos", "end": "end_pos", "text": "mention_text"}
    )


def ground_mentions(records: Records, lexicon: Lexicon) -> DataFrame:
    """Return one row per mention and candidate lexicon entry, ranked from 1."""
    mentions = explode_mentions(
        records.tagged(Tagger(lexicon.matches()), ["start", "matches"])
    )
    return mentions.selectExpr("*", "posexplode(matches) AS (place, match)").selectExpr(
        *RECORD_KEY,
        "field",
        "start AS start_pos",
        "place + 1 AS match_rank",
        "match.term.*",
        "match.score",
    )


def extract_record_terms(annotations: DataFrame) -> DataFrame:
    """Return the distinct ``raw_curie`` values of each record's top matches, with the ``name`` from the last mention.

    A record with no terms yields one row with null term columns, so every record appears in the result.
    """
    terms = top_terms(
        all_mentions(F.col("title_annotations"), F.col("abstract_annotations"))
    )
    indexed_terms = F.transform(
        terms,
        lambda term, index: F.struct(
            raw_curie(term).alias("raw_curie"), index, term["entry_name"].alias("name")
        ),
    )
    return _deduplicate_terms(annotations, indexed_terms)


def tag_record_terms(records: Records, lexicon: Lexicon) -> DataFrame:
    """Tag records and return the same result as ``extract_record_terms``, without building full annotations."""
    tagged = records.tagged(
        Tagger(lexicon.best_terms().drop("is_ambiguous")), ["raw_curie", "name"]
    )
    indexed_terms = "transform(title_annotations || abstract_annotations, (term, i) -> struct(term.raw_curie, i, term.name))"
    return _deduplicate_terms(tagged, F.expr(indexed_terms))


def explode_mentions(tagged: DataFrame) -> DataFrame:
    """Explode tagged records into one row per mention, with its source ``field``."""
    unpivot_expr = "stack(2, 'title', title_annotations, 'abstract', abstract_annotations) AS (field, mentions)"
    return tagged.selectExpr(*RECORD_KEY, unpivot_expr).selectExpr(
        *RECORD_KEY, "field", "inline(mentions)"
    )


def _deduplicate_terms(records: DataFrame, indexed_terms: Column) -> DataFrame:
    """Keep the last (identifier, index, name) struct per identifier, deduplicating within each row to avoid a shuffle."""
    keep_last_expr = "filter(terms, (term, i) -> NOT (term.raw_curie <=> get(terms, i + 1).raw_curie))"
    sorted_terms = records.select(
        *RECORD_KEY, F.sort_array(indexed_terms).alias("terms")
    )
    return sorted_terms.selectExpr(
        *RECORD_KEY, f"inline_outer({keep_last_expr})"
    ).select(*RECORD_KEY, "raw_curie", "name")
