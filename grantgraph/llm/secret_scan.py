"""Detect and redact credentials in text.

Three regex patterns match secrets that are recognizable on their own. The text is also parsed into assignments, and
each literal is scored by the most sensitive name its value flows into. This detects secrets assembled from harmless
variables, and skips settings that only refer to secrets, such as ``password_file``.

No shuffle is needed, and only texts that match a prefilter are sent from the JVM to Python.
"""

import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from grantgraph.llm.assignments import Constant, parse_assignments
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

# Kinds detected without parsing, as (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
# A "literal" is assigned directly to a sensitive name. A "constant" reaches one through other variables.
KINDS = (*PATTERNS, "literal", "constant")
MIN_SCORE = 0.5

# Confidence that a name holds a secret, based on the words it contains.
SENSITIVE_NAMES = {
    r"pass ?(?:word|wd|phrase)s?|\bpwd|secrets?|(?:api|access|private|signing|encryption|master|auth) ?keys?": 1.0,
    r"\b(?:pass|pw|credentials?|bearer|authorization)|token": 0.8,
    r"\b(?:key|salt|auth)": 0.55,
}
# If one of these follows the sensitive word, the name describes a secret rather than holding one.
DESCRIPTIVE_WORDS = (
    "algorithm count dir endpoint env error expires expiry field file format header hint id label length message mode "
    "name path pattern policy prefix prompt regex size timeout ttl type uri url"
).split()
# Placeholder literals that are not real secrets.
PLACEHOLDER = r"(?i)(?:none|null|nil|true|false|undefined|<.*>|\[.*\]|x+|\*+)\Z|your|change[ _-]?me|example|dummy|todo"

# A text can only have findings if it matches this pattern.
_PREFILTER_PATTERN = r"(?i:pass|pw|secret|token|key|credential|bearer|auth|salt)|AKIA|[0-9a-f]{24}|://[^\s:/@]*+:"
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Distinct character count at which a value looks random, and space ratio above which it is treated as prose.
_RANDOM_ALPHABET, _PROSE_SPACES = 14, 0.08


class Finding(NamedTuple):
    """A matched span in zero-based code points, end exclusive. The secret itself starts at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    name: str | None
    score: float


_FINDINGS_TYPE = pa.list_(
    pa.struct(
        zip(
            Finding._fields,
            [pa.string(), *[pa.int32()] * 3, pa.string(), pa.float64()],
            strict=True,
        )
    )
)


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``secrets`` column listing each ``Finding`` in ``text``, sorted by start and then in ``KINDS`` order.

    ``PATTERNS`` matches are leftmost, do not overlap within a kind, and score 1. Literals that score at least
    ``min_score`` are reported with the sensitive ``name`` they flow into. Spans of different kinds may overlap.
    Texts of any length are scanned in full, in linear time. Null or empty texts have no findings, and every row,
    including duplicates, is scanned independently.
    """
    findings = _apply_with_prefilter(
        lambda text: find_secrets(text, min_score), _FINDINGS_TYPE, min_score
    )
    return docs.withColumn("secrets", F.coalesce(findings, F.array()))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each secret that ``scan_secrets`` finds in ``text`` with ``mask``, keeping all rows.

    Names, quotes and all other text are preserved. Overlapping secrets merge into one mask, and null texts stay null.
    """

    def redact_text(text: str) -> str:
        parts, position = [], 0
        for start, end in sorted(
            (finding.value_start, finding.end)
            for finding in find_secrets(text, min_score)
        ):
            if start >= position:
                parts += [text[position:start], mask]
            position = max(position, end)
        return "".join([*parts, text[position:]])

    return docs.withColumn(
        "text",
        F.coalesce(_apply_with_prefilter(redact_text, pa.string(), min_score), "text"),
    )


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return the findings for a single text, as described in ``scan_secrets``."""
    literals = sorted(
        _score_literals(text, min_score), key=lambda finding: finding.score
    )
    best_by_span = {(finding.start, finding.end): finding for finding in literals}
    findings = [*_find_pattern_matches(text), *best_by_span.values()]
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a name in snake, kebab, dotted or camel case is to hold a secret."""
    words = " ".join(_NAME_WORD.findall(name)).lower()
    for pattern, weight in SENSITIVE_NAMES.items():
        if match := re.search(rf"(?:{pattern})\b", words):
            return (
                weight
                if set(words[match.end() :].split()).isdisjoint(DESCRIPTIVE_WORDS)
                else 0.0
            )
    return 0.0


def value_strength(value: Constant) -> float:
    """Score from 0 to 1 how much a value resembles a secret rather than a setting, prose or an identifier."""
    if value.length < 4 or len(value.alphabet) < 3:
        return 0.0
    if value.n_spaces > _PROSE_SPACES * value.length:
        return 0.3
    if all(character.isalpha() or character in "_.-/" for character in value.alphabet):
        return 0.6 if value.is_quoted else 0.3
    return 0.7 + 0.3 * min(1.0, len(value.alphabet) / _RANDOM_ALPHABET)


def _find_pattern_matches(text: str) -> Iterator[Finding]:
    for kind, (pattern, min_chars) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if match.end() - (value_start := match.start(match.lastindex)) >= min_chars:
                yield Finding(
                    kind,
                    *match.span(),
                    value_start,
                    match[1] if match.lastindex > 1 else None,
                    1.0,
                )


def _score_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Yield findings for literals, propagating each assignment's best score backwards to its dependencies."""
    assignments = parse_assignments(text)
    best_scores = [
        (
            name_sensitivity(assignment.name) * value_strength(assignment.value),
            assignment.name,
        )
        for assignment in assignments
    ]
    for index, assignment in reversed(list(enumerate(assignments))):
        score, name = best_scores[index]
        if score < min_score:
            continue
        for dependency in assignment.uses:
            best_scores[dependency] = max(
                best_scores[dependency], best_scores[index], key=lambda pair: pair[0]
            )
        for start, end in assignment.literals:
            if (
                not re.match(PLACEHOLDER, text[start:end])
                and text[start:end].lower() != name.lower()
            ):
                yield Finding(
                    "literal" if name == assignment.name else "constant",
                    start,
                    end,
                    start,
                    name,
                    score,
                )


def _apply_with_prefilter(
    func: Callable[[str], Any], return_type: pa.DataType, min_score: float
) -> Column:
    """Apply ``func`` to each ``text`` that matches the prefilter, returning null for the rest."""
    if not 0 < min_score <= 1:
        raise ValueError("The least score must be above 0 and at most 1")

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [func(text.as_py()) if text.is_valid else None for text in texts],
            return_type,
        )

    # Mark the UDF nondeterministic so that a downstream filter on its result does not evaluate it twice.
    return apply_to_batch.asNondeterministic()(
        F.when(F.col("text").rlike(_PREFILTER_PATTERN), F.col("text"))
    )
