"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Handling of nulls, duplicate rows and empty tables follows the stage's underlying operator.
No stage truncates its input text, regardless of length.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--work-dir WORK_DIR]
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantgraph.llm.arrays import configure_arrow_batch_size
from grantgraph.llm.boilerplate import remove_boilerplate
from grantgraph.llm.columns import unwrap_row, wrap_row
from grantgraph.llm.jobs import (
    MAX_EPOCHS,
    SOURCE_WEIGHTS,
    default_tokenizer,
    read_table,
)
from grantgraph.llm.language import identify_languages, train_language_model
from grantgraph.llm.mixing import document_sizes, plan_mix, assign_cyclic_weights
from grantgraph.llm.near_duplicates import drop_near_duplicates
from grantgraph.llm.packing import pack_examples
from grantgraph.operators.skew import ensure_parallelism
from grantgraph.session import get_session
from grantgraph.sources.folders import (
    VersionedOutput,
    new_scratch_folder,
    scratch_space,
)

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the labelled languages, and set ``lang`` to the predicted language.

    Texts that are null or contain no letters are dropped. The result is empty if there are no labels to train on.
    """
    configure_arrow_batch_size(spark)
    wrapped = wrap_row(ensure_parallelism(docs, "doc_id"), text=F.col("text"))
    wrapped = identify_languages(wrapped, train_language_model(docs))
    return _update_existing_columns(
        wrapped.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE),
        lang=F.col("lang_pred"),
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No documents are dropped.

    Exact and near-duplicates of a text do not make its lines boilerplate, so the next stage can keep one copy intact.
    """
    cleaned = remove_boilerplate(
        wrap_row(docs, text=F.col("text"), host=F.col("source")), spare_copies=True
    )
    return _update_existing_columns(
        cleaned, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents linked by 80% five-word shingle similarity, keeping the smallest id in each cluster."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Repeated documents keep their ``doc_id``."""
    sizes = document_sizes(docs)
    mix = plan_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    return unwrap_row(
        mix.sample(
            wrap_row(
                docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
            )
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the chunks of token ids into sequences of 1,024 tokens.

    ``epoch`` numbers the copies of a document from 0. Copies are never packed into the same sequence.
    """
    configure_arrow_batch_size(spark)
    # After mixing, each document has at most MAX_EPOCHS rows.
    doc_window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    examples = docs.select(
        "doc_id", "text", (F.row_number().over(doc_window) - 1).alias("epoch")
    )
    return pack_examples(examples, default_tokenizer(), epoch="epoch").withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each reads the previous stage's Parquet output.

    Outputs are written under ``work_dir``. Rerunning with the same directory resumes after the last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    root = work_dir or new_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        output = VersionedOutput(spark, f"{root}/{name}")
        if output.latest() is None:
            with output.publish() as folder:
                stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(output.current())
    return docs


def main() -> None:
    """Run the pipeline and write the packed chunks to a new Parquet table."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="where to write the pieces; it must not exist yet"
    )
    parser.add_argument(
        "--work-dir",
        help="where to keep each stage's table, so that a stopped run can go on",
    )
    args, spark = parser.parse_args(), get_session()
    with scratch_space(spark):
        run(spark, args.data_dir, args.work_dir).write.parquet(args.output_dir)


def _update_existing_columns(wrapped: DataFrame, **updates: Column) -> DataFrame:
    """Unwrap the documents and apply ``updates``, ignoring columns that are not in the original schema."""
    column_names = wrapped.schema["row"].dataType.names
    return unwrap_row(
        wrapped,
        **{name: value for name, value in updates.items() if name in column_names},
    )


if __name__ == "__main__":
    main()
