"""Quality filtering by weak supervision, with labeling rule accuracies estimated from the corpus.

Each rule labels a document good or bad, or abstains. Expectation-maximisation (Dawid and Skene 1979) uses agreement
between rules to estimate their per-class accuracies without ground-truth labels. Each document is scored by its
posterior probability of being good, so a single unreliable rule cannot reject it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.text_signals import compute_text_signals
from grantgraph.operators.lineage import store

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting collects one count per vote pattern, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Priors and their weight as a pseudo-count of documents. Each rule detects one kind of defect, so it passes most
# good documents, but also many bad ones that have other defects.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.97
_PRIOR_ON_BAD = 0.5
_PRIOR_WEIGHT = 10
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelingRule:
    """SQL predicates on the columns of ``compute_text_signals``. The rule abstains if neither is true."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """Return the rule's vote as a column. All rules abstain on texts without words."""
        return F.expr(
            f"CASE WHEN n_words = 0 THEN {ABSTAIN} WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} "
            f"ELSE {ABSTAIN} END"
        )


# Mostly adapted from Rae et al. 2021 and Raffel et al. 2020. Rules abstain between their good and bad thresholds.
RULES = (
    LabelingRule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols <= 0.02 * n_words"
    ),
    LabelingRule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters >= 0.9 * word_chars",
    ),
    LabelingRule(
        "capitals",
        bad="n_capitals > 0.5 * n_letters",
        good="n_capitals < 0.15 * n_letters",
    ),
    LabelingRule(
        "word_length",
        bad="word_chars / n_words NOT BETWEEN 3 AND 10",
        good="word_chars / n_words BETWEEN 4 AND 7",
    ),
    LabelingRule(
        "function_words",
        bad="n_words >= 50 AND n_function_words < 2",
        good="n_function_words >= 6",
    ),
    LabelingRule(
        "vocabulary",
        bad="n_distinct_words < pow(n_words, 0.7)",
        good="n_distinct_words > pow(n_words, 0.8)",
    ),
    LabelingRule(
        "repeated_runs",
        bad="n_repeat_words > 0.3 * n_words",
        good="n_repeat_words <= 0.1 * n_words",
    ),
    LabelingRule(
        "repeated_lines",
        bad="n_dup_lines > 0.3 * n_lines",
        good="n_lines > 1 AND n_dup_lines = 0",
    ),
    LabelingRule(
        "line_ends",
        bad="n_ended_lines < 0.3 * n_lines",
        good="n_ended_lines >= 0.8 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The proportion of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio (good vs. bad) of each possible vote, per rule."""
        return [
            {
                BAD: log((1 - sensitivity) / specificity),
                ABSTAIN: 0.0,
                GOOD: log(sensitivity / (1 - specificity)),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad, strict=True
            )
        ]

    def prior_log_odds(self) -> float:
        """Return the prior log-odds that a document is good."""
        return log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        log_odds = F.lit(self.prior_log_odds())
        for vote, weights in zip(votes, self.evidence(), strict=True):
            log_odds += (
                F.when(vote == GOOD, weights[GOOD])
                .when(vote == BAD, weights[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model on all documents and return their scores along with the model.

    The output has one row per input row, with the columns of ``compute_text_signals``, a ``votes`` struct and
    ``quality``, the posterior probability. Texts without words, including nulls, have quality 0. Duplicate rows all
    count toward the fit, and ``doc_id`` is only passed through.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    doc_votes = store(compute_text_signals(docs)).withColumn(
        "votes", F.struct(*(rule.vote().alias(rule.name) for rule in rules))
    )
    pattern_counts = doc_votes.filter("n_words > 0").groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(votes): n for votes, n in sorted(pattern_counts)}, len(rules)
    )
    posterior = model.posterior([F.col("votes")[rule.name] for rule in rules])
    return (
        doc_votes.withColumn(
            "quality", F.when(F.col("n_words") > 0, posterior).otherwise(0.0)
        ),
        model,
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Run expectation-maximisation on the document counts per vote pattern until convergence."""

    def get_params(model: LabelModel) -> tuple[float, ...]:
        return model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad

    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
    )
    while True:
        prev_model, model = model, _run_em_step(model, pattern_counts)
        if all(
            abs(a - b) < _TOLERANCE
            for a, b in zip(get_params(prev_model), get_params(model), strict=True)
        ):
            return model


def _run_em_step(
    model: LabelModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    """Compute expected good and bad counts per vote pattern (E-step), then re-estimate the parameters (M-step)."""
    evidence, n_good = model.evidence(), 0.0
    counts_on_good = [dict.fromkeys(weights, 0.0) for weights in evidence]
    counts_on_bad = [dict.fromkeys(weights, 0.0) for weights in evidence]
    for votes, n in pattern_counts.items():
        log_odds = model.prior_log_odds() + sum(
            weights[vote] for weights, vote in zip(evidence, votes, strict=True)
        )
        expected_good = n / (1 + exp(-log_odds))
        n_good += expected_good
        for rule_idx, vote in enumerate(votes):
            counts_on_good[rule_idx][vote] += expected_good
            counts_on_bad[rule_idx][vote] += n - expected_good

    def estimate_rate(successes: float, failures: float, prior: float) -> float:
        return (successes + prior * _PRIOR_WEIGHT) / (
            successes + failures + _PRIOR_WEIGHT
        )

    return LabelModel(
        estimate_rate(n_good, sum(pattern_counts.values()) - n_good, _PRIOR_GOOD_SHARE),
        tuple(
            estimate_rate(counts[GOOD], counts[BAD], _PRIOR_ON_GOOD)
            for counts in counts_on_good
        ),
        tuple(
            estimate_rate(counts[BAD], counts[GOOD], _PRIOR_ON_BAD)
            for counts in counts_on_bad
        ),
    )
