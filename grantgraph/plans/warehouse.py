"""Access to a data folder's tables and the derived datasets that most jobs use as input."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from grantgraph.annotation.bucketed import read_bucketed
from grantgraph.annotation.entities import build_entity_sets, entity_sets
from grantgraph.annotation.lexicon import Lexicon
from grantgraph.annotation.records import (
    Records,
    extract_record_terms,
    tag_record_terms,
)
from grantgraph.annotation.saved import read_saved_annotations
from grantgraph.annotation.tagger import Tagger
from grantgraph.graph.build import GraphSources, outcome_links
from grantgraph.graph.model import Graph, derive_graph
from grantgraph.ingest.current import current_projects, get_latest_snapshot
from grantgraph.operators.lineage import store
from grantgraph.search.publications import publication_records
from grantgraph.sources.folders import VersionedOutput
from grantgraph.sources.tables import DataFolder
from grantgraph.stages import read_loaded_graph

BUCKETED_RECORDS = "bucketed_records"


@dataclass(frozen=True)
class Warehouse(DataFolder):
    """A data folder that exposes stored tables as ``warehouse[name]`` and derived datasets as attributes.

    If ``annotations_dir`` is set, terms and entities come from saved annotations. If ``graph_dir`` is set, the saved
    graph is used. Both avoid tagging the text again. Records are read from the bucketed tables in ``records_dir``, or
    from the data folder's ``BUCKETED_RECORDS`` subfolder if it was loaded with bucketed tables.
    """

    annotations_dir: str | None = None
    graph_dir: str | None = None
    records_dir: str | None = None

    def lines(self, name: str) -> DataFrame:
        """Return an export table with ``row_no`` renamed to ``load_order``."""
        return self[name].withColumnRenamed("row_no", "load_order")

    @cached_property
    def projects(self) -> DataFrame:
        """The current row for each application."""
        return current_projects(self.lines("projects"))

    @cached_property
    def abstracts(self) -> DataFrame:
        """All rows of the abstracts table."""
        return self.lines("abstracts")

    @cached_property
    def patents(self) -> DataFrame:
        """The latest patent snapshot."""
        return get_latest_snapshot(self.lines("patents"))

    @cached_property
    def trials(self) -> DataFrame:
        """The latest trial snapshot."""
        return get_latest_snapshot(self.lines("trials"))

    @cached_property
    def links(self) -> DataFrame:
        """The links from core projects to publications, patents and trials."""
        return outcome_links(self["publinks"], self.patents, self.trials)

    @cached_property
    def publications(self) -> DataFrame:
        """The records queried by publication searches."""
        return publication_records(self["publinks"], self.projects)

    @cached_property
    def lexicon(self) -> Lexicon:
        """The lexicon with stopwords removed."""
        return Lexicon(self["lexicon"], self["stopwords"])

    @cached_property
    def entity_tagger(self) -> Tagger:
        """A tagger that maps each mention to its normalized entity."""
        return Tagger(self.lexicon.entities(self["curie_prefixes"]))

    @cached_property
    def records(self) -> Records:
        """Applications that have a title, joined with their abstracts."""
        bucketed_dir = self.records_dir or f"{self.path}/{BUCKETED_RECORDS}"
        if self.records_dir or VersionedOutput(self.spark, bucketed_dir).latest():
            return read_bucketed(self.spark, bucketed_dir)
        return Records(self.projects, self.abstracts)

    @cached_property
    def terms(self) -> DataFrame:
        """The grounded terms for each record."""
        if self.annotations_dir:
            return extract_record_terms(
                read_saved_annotations(self.spark, self.annotations_dir)
            )
        return tag_record_terms(self.records, self.lexicon)

    def entity_sets(self, *attributes: str) -> DataFrame:
        """Return each application's entities with the given project ``attributes``."""
        if not self.annotations_dir:
            return entity_sets(
                self.projects, self.abstracts, self.entity_tagger, attributes
            )
        entity_sets_df = build_entity_sets(
            self.terms, self["curie_prefixes"], "application_id"
        )
        if attributes:
            entity_sets_df = entity_sets_df.join(
                self.projects, "application_id", "left"
            )
        return entity_sets_df.select("application_id", *attributes, "entities")

    def exports(self) -> dict[str, DataFrame]:
        """Return the four export tables that are combined with the annotations to build the graph."""
        return {
            "projects": self.projects,
            "publinks": self["publinks"],
            "patents": self.patents,
            "trials": self.trials,
        }

    def graph_sources(self) -> GraphSources:
        """Return the inputs for building the graph. This annotates all records unless ``annotations_dir`` is set."""
        return GraphSources(
            **self.exports(), terms=store(self.terms), prefixes=self["curie_prefixes"]
        )

    def graph(self) -> Graph:
        """Read the graph from ``graph_dir`` if set, otherwise build it from its sources."""
        return (
            read_loaded_graph(self.spark, self.graph_dir)
            if self.graph_dir
            else derive_graph(self.graph_sources())
        )
