"""Extract the host and visible text of crawled pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantgraph.llm.columns import WHITE_SPACE

# The HTML elements that start a new line.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre"
    "|section|table|td|th|title|tr|ul"
)
_REWRITES = (
    (r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))", ""),
    (r"[\t-\r]+", " "),
    (rf"(?i)</?(?:{_BLOCK_TAGS})\b[^<>]*>", "\n"),
    (r"<[a-zA-Z/!?][^<>]*>", ""),
    (r"\n\s+", "\n"),
)
# The most common HTML entities. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def host_of(url: Column) -> Column:
    """Return the lower-case host of an absolute URL, without user info or port, or null if there is none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def visible_text(html: Column) -> Column:
    """Strip tags, scripts, styles and comments, returning one line per block element. Nulls are preserved."""
    for pattern, replacement in _REWRITES:
        html = F.regexp_replace(html, pattern, replacement)
    for entity, character in _HTML_ENTITIES.items():
        html = F.replace(html, F.lit(entity), F.lit(character))
    return F.btrim(html, F.lit(WHITE_SPACE))
