WITH links AS (
    SELECT * FROM patents
    WHERE patent_id IS NOT NULL AND project_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_epoch, patent_id, project_id ORDER BY row_no) = 1
), steps AS (
    SELECT snapshot_epoch AS later, lag(snapshot_epoch) OVER (ORDER BY snapshot_epoch) AS earlier
    FROM (SELECT DISTINCT snapshot_epoch FROM patents)
    QUALIFY earlier IS NOT NULL
)
SELECT later AS snapshot_epoch, patent_id, project_id,
       CASE WHEN a.row_no IS NULL THEN 'added' WHEN b.row_no IS NULL THEN 'removed' ELSE 'retitled' END AS change,
       a.patent_title AS old_title, b.patent_title AS new_title
FROM (SELECT * FROM links JOIN steps ON snapshot_epoch = earlier) a
FULL JOIN (SELECT * FROM links JOIN steps ON snapshot_epoch = later) b USING (later, patent_id, project_id)
WHERE a.row_no IS NULL OR b.row_no IS NULL OR a.patent_title IS DISTINCT FROM b.patent_title
