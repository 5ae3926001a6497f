"""Node labels, edge types and identifiers of the form ``prefix:local_id`` (CURIEs)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PROJECT = "ResearchProject"
ENTITY = "BioEntity"
PATENT = "Patent"
TRIAL = "ClinicalTrial"
PUBLICATION = "Publication"

# Prefix prepended to the source id to form a node id, by node label.
ID_PREFIXES = {
    PROJECT: "nihreporter.project:",
    PATENT: "google.patent:US",
    TRIAL: "clinicaltrials:",
    PUBLICATION: "pubmed:",
}

# Edge type by destination node label. The source node is always a project.
EDGE_TYPES = {
    ENTITY: "has_grounded_term",
    PATENT: "has_patent",
    TRIAL: "has_clinical_trial",
    PUBLICATION: "has_publication",
}


def node_id(label: str, source_id_col: str) -> Column:
    """Build a node id from ``source_id_col``. A null source id yields null, never a bare prefix."""
    return F.concat(F.lit(ID_PREFIXES[label]), F.col(source_id_col).cast("string"))


def label_from_node_id(node_id_col: str) -> Column:
    """Derive the label from a node id's prefix. Any other prefix is a vocabulary prefix and maps to ``ENTITY``."""
    cases = " ".join(
        f"WHEN startswith({node_id_col}, '{prefix}') THEN '{label}'"
        for label, prefix in ID_PREFIXES.items()
    )
    return F.expr(f"CASE {cases} ELSE '{ENTITY}' END")


def raw_curie(term: Column) -> Column:
    """Build a lexicon term's unnormalized CURIE from its lower-cased ``db``, a colon and its ``id``."""
    return F.concat(F.lower(term["db"]), F.lit(":"), term["id"])
