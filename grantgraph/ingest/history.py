"""Capture changes between full snapshots, preserving history that an overwrite would lose."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantgraph.operators.skew import skew_join
from grantgraph.sources.folders import VersionedOutput
from grantgraph.sources.tables import read_published

STATUS_HISTORY_SCHEMA = (
    "nct_id STRING, valid_from BIGINT, valid_to BIGINT, study_status STRING"
)


def diff_patent_snapshots(patents: DataFrame) -> DataFrame:
    """Return the patent-project links added, removed or retitled in each snapshot relative to the previous one."""
    links = _get_snapshot_states(patents, ["patent_id", "project_id"], "patent_title")
    change_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'retitled' END AS change"
    return (
        _diff_snapshots(links, patents)
        .filter(
            F.col("snapshot_epoch") > patents.select(F.min("snapshot_epoch")).scalar()
        )
        .selectExpr(
            "snapshot_epoch",
            "patent_id",
            "project_id",
            change_expr,
            "old.value old_title",
            "new.value new_title",
        )
    )


def build_status_history(trials: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of trial statuses.

    Each row covers a run of consecutive snapshots in which a trial has the same status; ``valid_to`` is exclusive.
    """
    changes = _diff_snapshots(
        _get_snapshot_states(trials, ["nct_id"], "study_status"), trials
    )
    # A trial has at most one change per snapshot.
    next_change_epoch = F.lead("snapshot_epoch").over(
        Window.partitionBy("nct_id").orderBy("snapshot_epoch")
    )
    periods = changes.withColumn("valid_to", next_change_epoch).filter(
        "new IS NOT NULL"
    )
    return periods.selectExpr(
        "nct_id",
        "snapshot_epoch AS valid_from",
        "valid_to",
        "new.value AS study_status",
    )


def update_status_history(trials: DataFrame, table_dir: str) -> DataFrame:
    """Merge the ``trials`` snapshots that are newer than the stored history and return the updated history.

    The table's version number is the epoch of its last merged snapshot, which makes the merge idempotent.
    A new table is backfilled in one pass from all snapshots before the latest.
    """
    spark = trials.sparkSession
    versions = VersionedOutput(spark, table_dir)
    if versions.latest() is None:
        backfill_cutoff = (trials.agg(F.max("snapshot_epoch")).first()[0] or 0) - 1
        with versions.publish(backfill_cutoff) as version_dir:
            build_status_history(
                trials.filter(f"snapshot_epoch <= {backfill_cutoff}")
            ).write.parquet(f"{version_dir}/history")
    while True:
        history = read_published(spark, table_dir, "history", STATUS_HISTORY_SCHEMA)
        next_epoch = (
            trials.filter(f"snapshot_epoch > {max(versions.finished())}")
            .agg(F.min("snapshot_epoch"))
            .first()[0]
        )
        if next_epoch is None:
            return history
        with versions.publish(next_epoch) as version_dir:
            merge_status_snapshot(history, trials, next_epoch).write.parquet(
                f"{version_dir}/history"
            )


def merge_status_snapshot(
    history: DataFrame, trials: DataFrame, epoch: int
) -> DataFrame:
    """Merge the snapshot at ``epoch`` into the status history.

    Closes the open periods of changed or removed trials and opens periods for changed or new trials.
    """
    snapshot = _get_snapshot_states(
        trials.filter(f"snapshot_epoch = {epoch}"), ["nct_id"], "study_status"
    )
    joined = history.filter("valid_to IS NULL").join(snapshot, "nct_id", "full")
    is_unchanged = "(valid_from IS NOT NULL AND state IS NOT NULL AND study_status <=> state.value)"
    existing_period = (
        f"nct_id, valid_from, if({is_unchanged}, NULL, {epoch}L), study_status"
    )
    new_period = f"nct_id, if({is_unchanged}, NULL, snapshot_epoch), NULL, state.value"
    updated_periods = joined.selectExpr(
        f"stack(2, {existing_period}, {new_period})"
    ).toDF(*history.columns)
    return history.filter("valid_to IS NOT NULL").union(
        updated_periods.filter("valid_from IS NOT NULL")
    )


def _get_snapshot_states(
    snapshots: DataFrame, key_cols: list[str], value_col: str
) -> DataFrame:
    """Return the first value per key and snapshot, in a ``state`` struct to distinguish nulls from missing rows."""
    state_expr = F.expr(f"struct(min_by({value_col}, load_order) AS value) AS state")
    return (
        snapshots.dropna(subset=key_cols)
        .groupBy("snapshot_epoch", *key_cols)
        .agg(state_expr)
    )


def _diff_snapshots(states: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the keys whose state changed between consecutive snapshots, with the ``old`` and ``new`` states."""
    key_cols = states.drop("snapshot_epoch", "state").columns
    # The unpartitioned window sees only one row per snapshot, regardless of snapshot size.
    epochs = snapshots.select("snapshot_epoch").distinct()
    epoch_pairs = epochs.withColumn(
        "next_epoch", F.lead("snapshot_epoch").over(Window.orderBy("snapshot_epoch"))
    ).dropna()
    old = skew_join(states, epoch_pairs, "snapshot_epoch").selectExpr(
        "next_epoch AS snapshot_epoch", *key_cols, "state AS old"
    )
    new = states.withColumnRenamed("state", "new")
    return old.join(new, ["snapshot_epoch", *key_cols], "full").filter(
        "NOT (old <=> new)"
    )
