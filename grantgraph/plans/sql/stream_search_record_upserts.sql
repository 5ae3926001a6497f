-- uses: ingest_search_responses
WITH newest AS (
    SELECT r.* FROM ingest_search_responses r JOIN search_calls USING (call_id)
    WHERE r.endpoint = 'projects/search' AND appl_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appl_id ORDER BY called_at DESC, call_id DESC, position DESC) = 1
)
SELECT appl_id, call_id AS last_call_id, n.project_title, n.award_amount, org_name, cong_dist
FROM newest n LEFT JOIN project_records USING (appl_id)
UNION ALL
SELECT appl_id, NULL, project_title, award_amount, organization.name, cong_dist
FROM project_records ANTI JOIN newest USING (appl_id)
