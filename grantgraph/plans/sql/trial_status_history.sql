WITH snapshots AS (
    SELECT snapshot_epoch, row_number() OVER (ORDER BY snapshot_epoch) AS place
    FROM (SELECT DISTINCT snapshot_epoch FROM trials)
), statuses AS (
    SELECT * FROM trials JOIN snapshots USING (snapshot_epoch)
    WHERE nct_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_epoch, nct_id ORDER BY row_no) = 1
), runs AS (
    SELECT nct_id, study_status, min(snapshot_epoch) AS valid_from, max(place) AS last_place
    FROM (SELECT *, place - row_number() OVER (PARTITION BY nct_id, study_status ORDER BY place) AS run FROM statuses)
    GROUP BY nct_id, study_status, run
)
SELECT nct_id, valid_from, snapshot_epoch AS valid_to, study_status
FROM runs
LEFT JOIN snapshots ON place = last_place + 1
