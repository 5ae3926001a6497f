"""Tests that operators that clean up shuffle files early return the same rows after executors lose their data."""

from grantgraph.llm.jobs import conversation_digests, near_duplicates, read_table
from grantgraph.llm.sql import NEAR_DUPLICATES
from tests.compare import assert_rows
from tests.llm.corpora import connect_sample_database

TURN_DIGESTS_SQL = """
SELECT conv_id, sha256(string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn, role, text))
FROM conversations
GROUP BY conv_id
"""


def test_near_duplicates_recover_from_executor_loss(spark, small_dir, losses):
    assert_rows(
        near_duplicates(spark, small_dir),
        connect_sample_database(small_dir).sql(NEAR_DUPLICATES).fetchall(),
    )


def test_conversation_formatting_recovers_from_executor_loss(spark, small_dir, losses):
    digests_df = conversation_digests(read_table(spark, small_dir, "conversations"))
    assert_rows(
        digests_df.select("conv_id", "turns_sha256"),
        connect_sample_database(small_dir).sql(TURN_DIGESTS_SQL).fetchall(),
    )
