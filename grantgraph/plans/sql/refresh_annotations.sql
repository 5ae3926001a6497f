-- uses: text_mentions, lexicon_candidates
WITH states(is_new) AS (VALUES (false), (true)), titles AS (
    SELECT is_new, application_id, project_title
    FROM states JOIN projects ON is_new OR file_year < 2025
    QUALIFY row_number() OVER (PARTITION BY is_new, application_id ORDER BY file_year DESC, row_no DESC) = 1
), bodies AS (
    SELECT * FROM states JOIN abstracts ON is_new OR file_year < 2025 WHERE abstract_text IS NOT NULL
), found AS (
    SELECT digest, list(curie) AS curies
    FROM text_mentions JOIN lexicon_candidates USING (surface_key)
    WHERE match_rank = 1
    GROUP BY digest
), records AS (
    SELECT is_new, application_id, project_title, abstract_text,
           (row_number() OVER (PARTITION BY is_new, application_id ORDER BY row_no))::INT AS record_no,
           coalesce(t.curies, []) || coalesce(a.curies, []) AS curies
    FROM titles
    LEFT JOIN bodies USING (is_new, application_id)
    LEFT JOIN found t ON t.digest = md5(project_title)
    LEFT JOIN found a ON a.digest = if(length(abstract_text) >= 10, md5(abstract_text), NULL)
    WHERE project_title IS NOT NULL
), compared AS (
    SELECT application_id, record_no,
           CASE WHEN was.is_new IS NULL THEN 'added'
                WHEN now.is_new IS NULL THEN 'removed'
                WHEN was.project_title = now.project_title
                     AND was.abstract_text IS NOT DISTINCT FROM now.abstract_text THEN 'kept'
                ELSE 'changed' END AS action,
           coalesce(was.curies, []) AS earlier, coalesce(now.curies, []) AS later
    FROM (FROM records WHERE NOT is_new) was FULL JOIN (FROM records WHERE is_new) now USING (application_id, record_no)
)
SELECT application_id, record_no, action, len(later)::INT AS n_mentions, list_unique(later)::INT AS n_entities,
       (list_unique(earlier || later) - list_unique(earlier))::INT AS n_gained,
       (list_unique(earlier || later) - list_unique(later))::INT AS n_lost
FROM compared
