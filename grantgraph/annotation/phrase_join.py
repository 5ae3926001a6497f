"""Join-based tagging that scales to a lexicon of any size.

Every token is checked against a fixed-size sketch that records which tokens may start a surface form, and the
maximum length of that form. Only the phrases that pass this prefilter are shuffled for the lexicon join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.functions.mentions import without_overlaps
from grantgraph.functions.text import GAP_PATTERN, TOKEN, tokens
from grantgraph.operators.skew import skew_join

_SKETCH_SLOTS = 1 << 22
_PASSAGE_WORDS = 64


def tag_by_join(
    df: DataFrame,
    keys: Sequence[str],
    text_cols: Sequence[str],
    forms: DataFrame,
    fields: Sequence[str],
) -> DataFrame:
    """Replace each column in ``text_cols`` with its mentions, as described in ``Tagger.tag``."""
    form_tokens = F.split("surface_key", " ")
    sketch = forms.groupBy(_hash_to_slot(form_tokens[0]).alias("_slot")).agg(
        F.max(F.size(form_tokens)).alias("_longest")
    )
    max_form_tokens = sketch.agg(F.max("_longest")).first()[0] or 1

    passages = _split_into_passages(
        df.unpivot(list(keys), list(text_cols), "_field", "_text"), max_form_tokens
    )
    matches = skew_join(
        _extract_candidate_phrases(passages, keys, sketch), forms, "surface_key"
    )
    span = F.struct(
        "start",
        (-F.col("end")).alias("longest_first"),
        "end",
        F.struct(*fields).alias("mention"),
    )
    spans = matches.groupBy(*keys).agg(
        *(
            F.sort_array(F.collect_list(F.when(F.col("_field") == name, span))).alias(
                name
            )
            for name in text_cols
        )
    )
    # Wrap the keys in a struct to make the join null-safe.
    tagged = spans.select(
        F.struct(*keys).alias("_row"),
        *(without_overlaps(F.col(name)).alias(name) for name in text_cols),
    )
    all_rows = df.select(F.struct(*keys).alias("_row")).join(tagged, "_row", "left")
    return all_rows.select(
        "_row.*",
        *(F.coalesce(f"{name}.mention", F.array()).alias(name) for name in text_cols),
    )


def _hash_to_slot(token: Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(_SKETCH_SLOTS))


def _split_into_passages(texts: DataFrame, max_form_tokens: int) -> DataFrame:
    """Split ``_text`` into passages at token boundaries, to bound the work per phrase regardless of text length.

    Each passage carries its start offset and overlaps the next by enough to contain any form that starts in it.
    """
    chunk_size = max(_PASSAGE_WORDS, max_form_tokens)
    chunk_texts = F.regexp_extract_all(
        "_text", F.lit(rf"\G(?:{GAP_PATTERN}{TOKEN}){{1,{chunk_size}}}+"), 0
    )
    chunk_structs = F.transform(
        chunk_texts,
        lambda text: F.struct(text.alias("text"), F.length(text).alias("chars")),
    )
    chunks = F.col("_cuts")

    def build_passage(chunk: Column, index: Column) -> Column:
        overlap = F.regexp_extract(
            F.get(chunks, index + 1)["text"],
            rf"\A(?:{GAP_PATTERN}{TOKEN}){{0,{max_form_tokens - 1}}}+",
            0,
        )
        start_offset = F.aggregate(
            F.slice(chunks, 1, index), F.lit(0), lambda acc, x: acc + x["chars"]
        )
        return F.struct(
            F.concat_ws("", chunk["text"], overlap).alias("_passage"),
            start_offset.alias("_first_char"),
        )

    other_cols = texts.drop("_text").columns
    return texts.select(*other_cols, chunk_structs.alias("_cuts")).select(
        *other_cols, F.inline(F.transform(chunks, build_passage))
    )


def _extract_candidate_phrases(
    passages: DataFrame, keys: Sequence[str], sketch: DataFrame
) -> DataFrame:
    """Return every phrase that passes the sketch prefilter, with its ``surface_key``, ``text``, ``start`` and ``end``."""
    # Each segment is a token with its preceding separator.
    segments = F.regexp_extract_all("_passage", F.lit(rf"\G{GAP_PATTERN}{TOKEN}"), 0)
    tokens_df = passages.withColumns(
        {"_tokens": tokens("_passage"), "_pieces": segments}
    ).select("*", F.posexplode_outer("_tokens").alias("_place", "_token"))
    token_index = F.col("_place")
    n_tokens = F.col("_length")
    token_end = F.col("_first_char") + F.length(
        F.concat_ws("", F.slice("_pieces", 1, token_index + 1))
    )
    text = F.concat_ws("", "_token", F.slice("_pieces", token_index + 2, n_tokens - 1))
    return (
        tokens_df.withColumn("_slot", _hash_to_slot(F.lower("_token")))
        .join(F.broadcast(sketch), "_slot")
        .withColumn("start", token_end - F.length("_token"))
        .withColumn(
            "_length",
            F.explode(
                F.sequence(
                    F.lit(1), F.least("_longest", F.size("_tokens") - token_index)
                )
            ),
        )
        .select(
            *keys,
            "_field",
            F.lower(
                F.concat_ws(" ", F.slice("_tokens", token_index + 1, n_tokens))
            ).alias("surface_key"),
            text.alias("text"),
            "start",
            (F.col("start") + F.length(text)).alias("end"),
        )
    )
