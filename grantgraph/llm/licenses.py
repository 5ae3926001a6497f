"""License scanning: compare sliding word windows with templates by the Dice coefficient of their bigrams.

A notice is a small part of a document and may be line-wrapped or embedded in other text, so layout is ignored and each
template is compared with every window of the same word count. For sets of sizes ``a <= b``, the coefficient is at most
``2a / (a + b)``. This bound gives each template a minimum bigram overlap, which prunes most templates for a document
and most windows for a template.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.functions.binding import let
from grantgraph.llm.columns import null_to_empty
from grantgraph.llm.license_templates import TEMPLATES
from grantgraph.operators.lineage import store
from grantgraph.operators.ranking import first_rows
from grantgraph.operators.skew import skew_join

MIN_DICE = 0.8
MAX_TEMPLATE_CHARS = 8_000_000

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# ``span`` is a template's bigram count including duplicates, ``wording`` holds its distinct bigrams, longest first,
# and ``fewest`` is the minimum overlap required for a match.
_TEMPLATES_SCHEMA = "array<struct<license: string, span: int, wording: array<string>, fewest: int, version: string>>"
# Relaxes the size bound to allow for floating-point rounding error.
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return one row per input row with ``doc_id``, the best ``license``, its ``dice`` score and all ``findings``.

    ``templates`` are (license, text) pairs. A window matches if it scores at least ``min_dice``; a text shorter than
    the template is a single window. If the license name ends in a version, the window must also contain the template's
    first sequence of numbers. A match is suppressed if a higher-ranked match covers its midpoint. Matches are ranked
    by coefficient, then length, then license name.

    Each finding holds a ``license`` with its best ``dice`` and ``passage``. Findings are sorted by descending score,
    then name. If nothing matches, as for null or empty text, ``findings`` is empty and ``license`` and ``dice`` are
    null. Texts are scanned in linear time without truncation. Rows with the same ``doc_id``, including null, share
    their findings.
    """
    prepared = _prepare_templates(docs.sparkSession, templates, min_dice)
    # Prefix filter: a match needs ``fewest`` of a template's bigrams, so the last ``fewest - 1`` can be skipped.
    # The longest bigrams form the prefix because they are the most selective.
    prefix_bigrams = sorted(
        {
            b
            for t in prepared
            for b in t["wording"][: len(t["wording"]) - t["fewest"] + 1]
        }
    )
    candidates = docs.select(F.struct("doc_id").alias("doc"), "text").filter(
        F.exists(
            word_bigrams(F.col("text")), lambda bigram: bigram.isin(prefix_bigrams)
        )
    )
    matches = candidates.select(
        "doc",
        F.xxhash64("text").alias("text_key"),
        F.inline_outer(_match_templates(prepared, min_dice)),
    )
    best_matches = _suppress_overlapping_matches(
        store(matches.filter("dice > 0")), max((t["span"] for t in prepared), default=1)
    )

    findings = first_rows(
        best_matches, ["doc", "license"], [F.desc("dice"), F.desc("span"), "passage"]
    )
    ordered = F.expr(
        "sort_array(collect_list(struct(-dice, struct(license, dice, passage) AS finding))).finding"
    )
    findings_by_doc = findings.groupBy("doc").agg(ordered.alias("findings"))
    return skew_join(
        docs.select(F.struct("doc_id").alias("doc")), findings_by_doc, "doc", "left"
    ).selectExpr(
        "doc.doc_id",
        "findings[0].license AS license",
        "findings[0].dice AS dice",
        "nvl(findings, array()) AS findings",
    )


def word_bigrams(text: Column) -> Column:
    """Return word bigrams after lowercasing, removing punctuation and normalizing "licence" to "license"."""
    return let(_words(text), _adjacent_pairs)


def _words(text: Column) -> Column:
    normalized = F.replace(
        F.lower(null_to_empty(text)), F.lit("licenc"), F.lit("licens")
    )
    return F.regexp_extract_all(normalized, F.lit(f"[{_WORD_CHARS}]+"), 0)


def _adjacent_pairs(words: Column) -> Column:
    return F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, i: F.concat(words[i], F.lit(" "), word),
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
) -> list[dict]:
    """Normalize templates with the same expressions as the documents, dropping any that have no bigrams."""
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    serialized = json.dumps(list(templates))
    if len(serialized) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Templates are part of the plan, and may have {MAX_TEMPLATE_CHARS} characters together"
        )
    pairs = spark.range(1, numPartitions=1).select(
        F.explode(F.from_json(F.lit(serialized), "array<array<string>>"))
    )
    name, text = pairs.col[0], pairs.col[1]
    numbers = F.regexp_extract(
        F.concat(F.lit(" "), F.array_join(_words(text), " ")), r"( v?\d+\b)+", 0
    )
    version = F.concat(F.when(name.rlike(r"\d\z"), numbers).otherwise(""), F.lit(" "))
    table = pairs.select(
        name.alias("license"),
        word_bigrams(text).alias("bigrams"),
        version.alias("version"),
    )
    by_length = "transform(array_distinct(bigrams), bigram -> struct(length(bigram), bigram AS text))"
    table = table.selectExpr(
        "license",
        "version",
        "size(bigrams) span",
        f"sort_array({by_length}, false).text wording",
    )
    min_overlap = F.ceil(F.size("wording") * (min_dice / (2 - min_dice) - _EPSILON))
    return [
        row.asDict()
        for row in table.withColumn("fewest", min_overlap).filter("span > 0").collect()
    ]


def _match_templates(prepared: list[dict], min_dice: float) -> Column:
    """Return ``license``, ``start``, ``span``, ``dice`` and ``passage`` for every matching window of ``text``."""
    templates = F.from_json(F.lit(json.dumps(prepared)), _TEMPLATES_SCHEMA)
    vocabulary = sorted({bigram for t in prepared for bigram in t["wording"]})

    def prune_templates(doc_bigrams: Column) -> Column:
        return F.filter(
            templates,
            lambda t: F.size(F.array_intersect(doc_bigrams, t.wording)) >= t.fewest,
        )

    def match_bigrams(bigrams: Column) -> Column:
        def match_positions(positions: Column) -> Column:
            def match_template(template: Column) -> Column:
                hits = F.filter(
                    positions,
                    lambda pos: F.array_contains(template.wording, bigrams[pos]),
                )
                return let(
                    hits,
                    lambda hits: _matching_windows(bigrams, hits, template, min_dice),
                )

            candidates = let(
                F.array_distinct(F.transform(positions, lambda pos: bigrams[pos])),
                prune_templates,
            )
            return F.flatten(F.transform(candidates, match_template))

        return let(
            F.array_compact(
                F.transform(bigrams, lambda b, i: F.when(b.isin(vocabulary), i))
            ),
            match_positions,
        )

    def match_with_passages(raw_tokens: Column) -> Column:
        def add_passage(match: Column) -> Column:
            passage = F.array_join(
                _subarray(raw_tokens, match.start, match.span + 1), ""
            )
            return match.withField(
                "passage",
                F.regexp_replace(
                    passage, rf"(?<=[{_WORD_CHARS}])[^{_WORD_CHARS}]++\z", ""
                ),
            )

        return F.transform(let(word_bigrams(F.col("text")), match_bigrams), add_passage)

    return let(
        F.regexp_extract_all("text", F.lit(f"[{_WORD_CHARS}]+[^{_WORD_CHARS}]*"), 0),
        match_with_passages,
    )


def _matching_windows(
    bigrams: Column, hits: Column, template: Column, min_dice: float
) -> Column:
    """Score windows with enough ``hits`` (positions of the template's bigrams in the text) and return the matches."""
    span = F.least(template.span, F.size(bigrams))

    def get_window_starts(hit: Column, i: Column) -> Column:
        last_required_hit = F.get(hits, i + template.fewest - 1)
        min_start = F.greatest(
            F.lit(0), F.get(hits, i - 1) + 1, last_required_hit - span + 1
        )
        max_start = F.least(hit, F.size(bigrams) - span)
        return F.when(
            last_required_hit.isNotNull() & (min_start <= max_start),
            F.sequence(min_start, max_start),
        )

    def match_at(start: Column) -> Column:
        def score_window(window: Column) -> Column:
            total_size = F.size(F.array_distinct(window)) + F.size(template.wording)
            dice = 2 * F.size(F.array_intersect(window, template.wording)) / total_size
            second_words = F.transform(
                window, lambda bigram: F.substring_index(bigram, " ", -1)
            )
            window_text = F.concat_ws(
                " ",
                F.lit(""),
                F.substring_index(window[0], " ", 1),
                second_words,
                F.lit(""),
            )
            fields = {
                "license": template.license,
                "start": start,
                "span": span,
                "dice": dice,
            }
            match = F.struct(*(value.alias(name) for name, value in fields.items()))
            return F.when(
                (dice >= min_dice) & window_text.contains(template.version), match
            )

        return let(_subarray(bigrams, start, span), score_window)

    return F.array_compact(
        F.transform(
            F.flatten(F.array_compact(F.transform(hits, get_window_starts))), match_at
        )
    )


def _subarray(elements: Column, start: Column, n: Column) -> Column:
    """Return ``n`` elements from ``start``. Inside a lambda, ``slice`` would copy the whole array on every call."""
    return F.transform(F.sequence(start, start + n - 1), lambda pos: elements[pos])


def _suppress_overlapping_matches(matches: DataFrame, max_span: int) -> DataFrame:
    """Drop matches whose midpoint is covered by a higher-ranked match.

    The range join is binned by position, using the longest template's span as the bin size.
    """
    ranked = matches.withColumn("rank", F.expr("struct(-dice, -span, license)"))
    bins_expr = f"explode(sequence(start DIV {max_span}, (start + span - 1) DIV {max_span})) AS stretch"
    right = ranked.selectExpr(
        "doc", "text_key", bins_expr, "struct(start, span, rank) AS rival"
    ).alias("rivals")
    left = ranked.selectExpr("*", "start + span DIV 2 AS middle").alias("own")
    join_condition = f"""own.doc = rivals.doc AND own.text_key = rivals.text_key AND middle DIV {max_span} = stretch
                AND middle - rival.start BETWEEN 0 AND rival.span - 1 AND rival.rank < rank"""
    return left.join(right, F.expr(join_condition), "left_anti")
