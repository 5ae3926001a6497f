"""Score each mention's candidate entities by spelling similarity, entry prior and surrounding text.

No curated labels are needed. Each entity's context is learned from the records that mention it by an
unambiguous surface form (distant supervision; Steppi et al. 2020).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantgraph.annotation.lexicon import Lexicon
from grantgraph.annotation.records import RECORD_KEY, Records, explode_mentions
from grantgraph.annotation.tagger import Tagger
from grantgraph.functions.identifiers import raw_curie
from grantgraph.functions.text import surface_key
from grantgraph.learning.features import with_words
from grantgraph.learning.word_model import WordModel
from grantgraph.operators.lineage import store
from grantgraph.operators.skew import SizedTable, skew_join

# Weight of each component in the total score, which is at most 1.
SPELLING_WEIGHT = 0.25
STATUS_WEIGHT = 0.25
CONTEXT_WEIGHT = 0.5
# Score for each surface form status, ordered from best to worst. A missing status scores 0.
STATUS_SCORES = {"name": 1.0, "synonym": 0.55, "former_name": 0.1}

_MENTION_KEY = (*RECORD_KEY, "field", "start")
_CANDIDATE_COLS = ("db", "id", "entry_name", "weight")
# Half of the similarity is case-insensitive, so a case difference is penalized less than a punctuation difference.
_SPELLING_SCORE_EXPR = """array_max(transform(surfaces, surface -> if(text = surface, 1D,
    1 - (levenshtein(text, surface) + levenshtein(lower(text), lower(surface)))
        / (2 * greatest(length(lower(text)), length(lower(surface)))))))"""


def score_matches(
    records: Records,
    lexicon: Lexicon,
    model_dir: str,
    statuses: DataFrame | None = None,
) -> DataFrame:
    """Return one row per mention and candidate, with a three-component ``score`` and a 1-based ``match_rank``.

    ``spelling`` is the similarity to the candidate's closest surface form, and is 1 only with ``exact_spelling``.
    ``standing`` is a prior based on the candidate's relative weight and its ``status``, the best one that ``statuses``
    (``surface, db, id, status``) lists for the entry and the mention's key. ``context`` is the entry's probability
    given the record's words. Ties are broken by ``weight_rank``, the candidate's position among the mention's matches.
    """
    # Mentions are tagged and materialized without their candidates, which are several times larger.
    candidates_by_key = SizedTable.of(_build_candidates(lexicon, statuses))
    tagged = records.tagged(
        Tagger(candidates_by_key.rows.select("surface_key")),
        ["start", "text", "surface_key"],
    )
    mentions = candidates_by_key.join_to(store(explode_mentions(tagged)), "surface_key")

    candidates = mentions.selectExpr(
        "* EXCEPT (candidates)", "size(candidates) = 1 AS is_sole", "inline(candidates)"
    )
    texts = records.texts().drop("annotatable")
    context_scores = _score_context(
        candidates.filter("NOT in_doubt"),
        candidates.filter("in_doubt"),
        texts,
        model_dir,
    )

    # Each window partition holds the candidates of a single mention.
    mention_window = Window.partitionBy(*_MENTION_KEY)
    odds = F.coalesce(
        F.exp(F.col("fit") - F.max("fit").over(mention_window)), F.lit(1.0)
    )
    with_odds = (
        candidates.filter("NOT is_sole")
        .join(context_scores, [*RECORD_KEY, "label"], "left")
        .withColumn("odds", odds)
    )
    # Sum in a fixed order so that identical texts get identical floating-point scores.
    ordered_window = mention_window.orderBy("weight_rank").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = _combine_scores(
        with_odds,
        F.col("odds") / F.sum(F.expr("odds / n_of_label")).over(ordered_window),
    ).withColumn(
        "match_rank",
        F.row_number().over(mention_window.orderBy(F.desc("score"), "weight_rank")),
    )
    single_matches = _combine_scores(
        candidates.filter("is_sole"), F.lit(1.0)
    ).withColumn("match_rank", F.lit(1))
    return ranked.union(single_matches).withColumnsRenamed(
        {"start": "start_pos", "text": "mention_text"}
    )


def compute_ranking_accuracy(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the top-1 accuracy ``by_score`` and ``by_weight`` over ``n_judged`` curated labels.

    Each label, duplicates included, is evaluated at the first mention of its surface in its application's first abstract.
    """
    join_keys = ["application_id", "surface_key"]
    rank_cols = {"by_score": "match_rank", "by_weight": "weight_rank"}
    top_matches = (
        F.expr(f"min(if({rank} = 1, struct(start_pos, db, id), NULL)) {name}")
        for name, rank in rank_cols.items()
    )
    predictions = (
        scored.filter("record_no = 1 AND field = 'abstract'")
        .groupBy(*join_keys)
        .agg(*top_matches)
    )
    evaluated = skew_join(
        labels.withColumn("surface_key", surface_key("surface")), predictions, join_keys
    )
    accuracy_exprs = (
        f"avg(int({name}.db = db AND {name}.id = id)) AS {name}" for name in rank_cols
    )
    return evaluated.selectExpr("count(*) AS n_judged", *accuracy_exprs)


def _score_context(
    unambiguous: DataFrame, ambiguous: DataFrame, texts: DataFrame, model_dir: str
) -> DataFrame:
    """Train on unambiguous mentions, then score the ``fit`` of each record's words to its ambiguous candidates."""
    pairs_to_score = store(ambiguous.select(*RECORD_KEY, "label").distinct())
    training_mentions = skew_join(
        unambiguous, pairs_to_score.select("label").distinct(), "label", "left_semi"
    )
    record_labels = training_mentions.selectExpr(
        *RECORD_KEY, "label", "string(NULL) AS doubt"
    )
    record_labels = record_labels.union(
        pairs_to_score.selectExpr(*RECORD_KEY, "NULL", "label")
    ).groupBy(*RECORD_KEY)
    label_sets = record_labels.agg(
        F.collect_set("label").alias("labels"), F.collect_set("doubt").alias("doubts")
    )
    # Attach training and candidate labels together, so the texts are joined only once.
    documents = store(
        with_words(texts.join(label_sets, list(RECORD_KEY), "left"), *RECORD_KEY)
    )
    WordModel.train(documents, model_dir)
    candidates = documents.selectExpr(*RECORD_KEY, "words", "explode(doubts) AS label")
    scored = WordModel.load(documents.sparkSession, model_dir).weigh(candidates)
    return scored.selectExpr(
        *RECORD_KEY, "label", "evidence / sqrt(n_words + 1) AS fit"
    )


def _combine_scores(candidates: DataFrame, context: Column) -> DataFrame:
    detail_cols = (
        F.expr("array_contains(surfaces, text) AS exact_spelling"),
        "status",
        "weight_rank",
    )
    score_cols = (
        F.expr(_SPELLING_SCORE_EXPR).alias("spelling"),
        "standing",
        F.least(context, F.lit(1.0)).alias("context"),
    )
    score = F.expr(
        f"{SPELLING_WEIGHT}D * spelling + {STATUS_WEIGHT}D * standing + {CONTEXT_WEIGHT}D * context"
    )
    return candidates.select(
        *_MENTION_KEY,
        "text",
        "surface_key",
        *_CANDIDATE_COLS,
        *detail_cols,
        *score_cols,
    ).withColumn("score", score)


def _build_candidates(lexicon: Lexicon, statuses: DataFrame | None) -> DataFrame:
    """Collect each surface key's candidates with their word model ``label``, and flag ambiguous keys as ``in_doubt``."""
    entry_keys = ["surface_key", "db", "id"]
    candidates = lexicon.entries.groupBy("surface_key", *_CANDIDATE_COLS).agg(
        F.collect_set("surface").alias("surfaces")
    )
    if statuses is None:
        candidates = candidates.withColumn("status", F.lit(None).cast("string"))
    else:
        best_status = F.coalesce(
            *(
                F.when(F.bool_or(F.col("status") == name), name)
                for name in STATUS_SCORES
            )
        )
        entry_statuses = (
            statuses.withColumn("surface_key", surface_key("surface"))
            .groupBy(*entry_keys)
            .agg(best_status.alias("status"))
        )
        candidates = candidates.join(entry_statuses, entry_keys, "left")

    key_window = Window.partitionBy("surface_key")
    weight = F.greatest("weight", F.lit(0))
    status_score = F.coalesce(
        *(
            F.when(F.col("status") == name, value)
            for name, value in STATUS_SCORES.items()
        ),
        F.lit(0),
    )
    label = raw_curie(F.struct("db", "id"))
    derived_cols = {
        "label": label,
        "n_of_label": F.count("*").over(Window.partitionBy("surface_key", label)),
        "weight_rank": F.row_number().over(
            key_window.orderBy(F.desc("weight"), "db", "id", "entry_name")
        ),
        "standing": (
            F.coalesce(F.try_divide(weight, F.max(weight).over(key_window)), F.lit(1.0))
            + status_score
        )
        / 2,
    }
    candidate_list = F.collect_list(
        F.struct(*_CANDIDATE_COLS, "status", "surfaces", *derived_cols)
    ).alias("candidates")
    return (
        candidates.withColumns(derived_cols)
        .groupBy("surface_key")
        .agg(candidate_list, F.expr("min(label) != max(label) in_doubt"))
    )
