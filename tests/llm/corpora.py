"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 34 !?",
    "x",
    "no\xa0break here",
    "é" * 70,
    "🧬 試験\x00",
    "a\n\nb\r\n",
]

# Column names that the operators use internally, for testing name collisions.
COLLIDING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "draw",
        "digest",
        "n",
        "size",
        "count",
        "rank",
        "words",
        "lines",
        "keys",
        "content",
        "found",
    ),
    *(
        "target",
        "weight",
        "repeats",
        "epoch",
        "score",
        "task",
        "prompt",
        "position",
        "tokens",
        "doc",
        "others",
    ),
    *(
        "keep_id",
        "group_size",
        "n_words",
        "Lang_Pred",
        "toxic",
        "toxicity",
        "start",
        "license",
        "a.b",
        "_route",
    ),
)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def generate_prose(
    rng: random.Random, n_words: int, syllables: str = "ka ro mi te lu sha ven or id"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def connect_sample_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "conversations"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection
