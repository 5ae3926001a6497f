"""Predefined jobs that each apply one operator to a full table in a corpus directory and return per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.llm.alignment import align_tokens, score_links
from grantgraph.llm.arrays import configure_arrow_batch_size
from grantgraph.llm.boilerplate import remove_boilerplate
from grantgraph.llm.chat import format_branches, extract_loss_texts, parse_turns
from grantgraph.llm.exact_duplicates import mark_exact_duplicates
from grantgraph.llm.language import identify_languages, train_language_model
from grantgraph.llm.licenses import scan_licenses
from grantgraph.llm.mixing import document_sizes, plan_mix, assign_cyclic_weights
from grantgraph.llm.near_duplicates import near_duplicate_components
from grantgraph.llm.packing import pack_examples
from grantgraph.llm.quality import score_quality
from grantgraph.llm.reply_trees import build_linear_branches
from grantgraph.llm.secret_scan import PATTERNS, scan_secrets
from grantgraph.llm.spelling import group_spelling_variants, extract_word_occurrences
from grantgraph.llm.toxicity import score_toxicity, train_toxicity_model
from grantgraph.llm.web_pages import host_of, visible_text
from grantgraph.operators.lineage import store
from grantgraph.operators.skew import ensure_parallelism

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory. Every job calls this, so it also sets the Arrow batch size."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(name: str = BYTE_TOKENIZER) -> str:
    """Return the path to a tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix and return the word count sampled per document and the target per source."""
    sizes = document_sizes(read_table(spark, data_dir, "documents"))
    mix = plan_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    return mix.with_repeats(sizes).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking those with at least 85% four-word shingle similarity."""
    return near_duplicate_components(
        _read_documents(spark, data_dir), shingle_words=4, similarity=0.85
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a document as kept if it scores at least 0.5, unless it has under 20 words or over 30% repeated words."""
    scored, _ = score_quality(_read_documents(spark, data_dir))
    return scored.withColumn(
        "base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    ).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        *("NOT base_failed AND quality >= 0.5 AS kept", "quality"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    held_out = _in_fold(2, of=4)
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return identify_languages(_read_documents(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact duplicate group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format a table of turns, then hash the turns parsed back from the output and the text in its loss mask."""
    text = F.col("text")
    parsed = format_branches(build_linear_branches(turns)).select(
        "conv_id",
        parse_turns(text).alias("turns"),
        F.concat_ws("", extract_loss_texts(text, F.col("loss_spans"))).alias("loss"),
        F.length(text).alias("formatted_chars"),
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(concat_ws('', transform(turns, t -> concat(t.role, '\n', t.text, '\n'))), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(formatted_chars) AS formatted_chars",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the 20% marked ``held_out`` are excluded from training."""
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = train_toxicity_model(read_table(spark, data_dir, "documents"), labels)
    scored = score_toxicity(_read_documents(spark, data_dir), model).withColumn(
        "held_out", held_out
    )
    return scored.selectExpr(
        "doc_id", "held_out", "toxicity AS score", "int(toxicity >= 0.5) AS predicted"
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove its host's boilerplate lines."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        visible_text(F.col("html")).alias("text"),
    )
    # Materialize the text: it is read twice (to count lines and to remove them), and extraction costs more than either.
    return remove_boilerplate(store(texts))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token ID checksum."""
    chunks = pack_examples(
        read_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer()
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, the matching passage and all detected licenses."""
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        *("doc_id", "license", "dice", "get(findings, 0).passage AS passage"),
        "array_join(sort_array(findings.license), ' AND ') AS all_licenses",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the pattern-based findings."""

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_findings(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_findings(F.col("secrets")).alias("spans"),
    )


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    tokenizer_a_file: str | None = None,
    tokenizer_b_file: str | None = None,
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the alignments by corpus frequency."""
    tokenizer_files = tokenizer_a_file or default_tokenizer(
        BYTE_TOKENIZER
    ), tokenizer_b_file or default_tokenizer(PIECE_TOKENIZER)
    aligned = align_tokens(
        _read_documents(spark, data_dir),
        *tokenizer_files,
        details=["groups", "id_pairs"],
    )
    hashed = aligned.withColumn(
        "groups", F.expr("if(groups = '', '', sha2(groups, 256))")
    )
    return score_links(hashed).selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups AS groups_sha256",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each of the corpus's longer words to a much more frequent canonical spelling, if one exists."""
    return group_spelling_variants(
        extract_word_occurrences(_read_documents(spark, data_dir))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
