-- uses: current_projects, text_mentions, lexicon_candidates, best_matches
WITH wanted AS (
    SELECT DISTINCT curie FROM text_mentions JOIN lexicon_candidates USING (surface_key)
    WHERE digest = md5('Velmorocyte and TRV-6') AND match_rank = 1 AND curie IS NOT NULL
)
SELECT application_id, project_title, count(*) AS n_mentions, bool_or(field = 'title') AS in_title
FROM best_matches
JOIN wanted USING (curie)
JOIN current_projects USING (application_id)
GROUP BY application_id, project_title
HAVING count(DISTINCT curie) = (SELECT count(*) FROM wanted)
