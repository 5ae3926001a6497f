r"""Chat formatting: render selected reply tree branches as training text with a loss mask.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][ANSWER]Hi.</s>[ROLE]tool[TEXT]42[/TEXT]

A control string inside a message is escaped with a backslash after its first character, as in ``[\INST]``. If it
already has backslashes there, one more is added. This prevents a message from injecting a turn, leaves other text
unchanged, and lets messages round-trip exactly through formatting and parsing.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantgraph.functions.binding import let
from grantgraph.llm.columns import null_to_empty
from grantgraph.llm.reply_trees import select_best_branches

BOS_TOKEN = "<s>"
# Opening and closing turn markers for each role. Any other role name is written between ROLE and TEXT.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_TEXT = "[/TEXT]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    ROLE,
    TEXT,
    END_TEXT,
)

_CHUNK_CHARS = 1024
_OPENING_MARKERS = {role: opening for role, (opening, _) in ROLE_MARKERS.items()}
_CLOSING_MARKERS = {role: closing for role, (_, closing) in ROLE_MARKERS.items()}
_CONTROL_SUFFIX_PATTERN = "|".join(
    rf"(?<={re.escape(control[0])})\\*+{re.escape(control[1:])}"
    for control in CONTROL_STRINGS
)
_CONTROL_START_PATTERN = rf"([<\[])(?={_CONTROL_SUFFIX_PATTERN})"
_TURN_PATTERN = "(?s)({}|{}(.*?){})(.*?)(?:{})".format(
    "|".join(map(re.escape, _OPENING_MARKERS.values())),
    re.escape(ROLE),
    re.escape(TEXT),
    "|".join(map(re.escape, [*_CLOSING_MARKERS.values(), END_TEXT])),
)


def format_conversations(messages: DataFrame, branches_per_tree: int = 1) -> DataFrame:
    """Format each branch chosen by ``select_best_branches`` as one row.

    Returns ``conv_id``, ``branch``, ``score``, ``text`` and ``loss_spans``. Trees can be arbitrarily large: only the
    turns of selected branches are collected in a task, where each branch is concatenated into one string.
    """
    return format_branches(select_best_branches(messages, branches_per_tree))


def format_branches(branches: DataFrame) -> DataFrame:
    """Concatenate each branch's turns, as produced by ``reply_trees``, into one ``text`` with its ``loss_spans``.

    The spans cover assistant messages, excluding markers. Each has a zero-based ``start`` and a ``length``, in code
    points. A null role or text is treated as empty.
    """
    role = null_to_empty("role")
    turns = branches.withColumns(
        {
            "opening": F.coalesce(
                _map_lookup(_OPENING_MARKERS, role),
                F.concat(F.lit(ROLE), escape(role), F.lit(TEXT)),
            ),
            "body": escape(null_to_empty("text")),
            "closing": F.coalesce(_map_lookup(_CLOSING_MARKERS, role), F.lit(END_TEXT)),
        }
    )
    formatted_turns = turns.selectExpr(
        *("conv_id", "branch", "score", "turn", "role"),
        *(
            "concat(opening, body, closing) AS piece",
            "length(opening) AS lead",
            "length(body) AS length",
        ),
    )
    preceding_turns = (
        Window.partitionBy("conv_id", "branch")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = (
        len(BOS_TOKEN)
        + F.coalesce(F.sum(F.length("piece")).over(preceding_turns), F.lit(0))
        + F.col("lead")
    )
    text = F.concat_ws(
        "",
        F.lit(BOS_TOKEN),
        F.sort_array(F.collect_list(F.struct("turn", "piece")))["piece"],
    )
    span = F.when(F.col("role") == "assistant", F.struct("start", "length"))
    return (
        formatted_turns.withColumn("start", start)
        .groupBy("conv_id", "branch", "score")
        .agg(text.alias("text"), F.sort_array(F.collect_list(span)).alias("loss_spans"))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an ordered array of turns, each with a ``role`` and ``text``."""
    role_by_marker = {opening: role for role, opening in _OPENING_MARKERS.items()}
    groups = enumerate(("opening", "role", "text"), 1)
    matches = F.arrays_zip(
        *(
            F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), i).alias(name)
            for i, name in groups
        )
    )

    def parse_turn(match: Column) -> Column:
        role = F.coalesce(
            _map_lookup(role_by_marker, match["opening"]), unescape(match["role"])
        )
        return F.struct(role.alias("role"), unescape(match["text"]).alias("text"))

    return F.transform(matches, parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in the loss mask.

    Seeking to a code point scans a string from the start, so the text is chunked once and each span scans only the
    chunks it overlaps.
    """

    def extract_spans(chunks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first, last = (
                F.floor(offset / _CHUNK_CHARS)
                for offset in (span["start"], span["start"] + span["length"])
            )
            chunk_text = F.array_join(
                F.transform(
                    F.sequence(first, last), lambda i: F.get(chunks, i.cast("int"))
                ),
                "",
            )
            return unescape(
                F.substring(
                    chunk_text, span["start"] % _CHUNK_CHARS + 1, span["length"]
                )
            )

        return F.transform(loss_spans, extract_span)

    return let(
        F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0),
        extract_spans,
    )


def escape(text: Column) -> Column:
    """Escape every control string in the text."""
    return F.regexp_replace(text, _CONTROL_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return F.regexp_replace(text, _CONTROL_START_PATTERN + r"\\", "$1")


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )
