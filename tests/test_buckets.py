"""Tests that bucketed titles and abstracts join without a shuffle and match the reference SQL."""

from grantgraph.annotation.bucketed import save_bucketed
from grantgraph.cli import JOBS
from grantgraph.plans.warehouse import Warehouse
from tests.compare import assert_matches_sql, explain_plan


def test_downstream_jobs_join_and_tag_without_shuffle(
    spark, odd_dir, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    records_dir = str(tmp_path / "a b")
    JOBS["bucket_project_texts"](
        spark, odd_dir, records_dir, n_buckets=spark.sparkContext.defaultParallelism
    )
    for job_name in ("project_texts", "find_mentions"):
        result_df = JOBS[job_name](spark, odd_dir, records_dir=records_dir)
        assert "Exchange" not in explain_plan(result_df)
        assert_matches_sql(result_df, odd_dir, job_name)
    assert spark.catalog.listTables() == []


def test_excludes_skewed_applications_from_buckets(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, odd_dir)
    records = save_bucketed(
        warehouse.projects, warehouse.abstracts, str(tmp_path), n_buckets=2, task_rows=3
    )
    regular, skewed = records.parts
    assert (
        regular.abstracts.groupBy("application_id")
        .count()
        .filter("count > 3")
        .isEmpty()
    )
    assert not skewed.is_bucketed
    assert_matches_sql(records.texts(), odd_dir, "project_texts")
