-- uses: project_texts, find_mentions, lexicon_candidates
WITH matches AS (
    SELECT surface_key,
           list({'term': {'db': db, 'id': id, 'entry_name': entry_name}, 'score': weight} ORDER BY match_rank) AS ranked
    FROM lexicon_candidates
    GROUP BY surface_key
), mentions AS (
    SELECT *, {'text': mention_text, 'start': start_pos, 'end': end_pos, 'matches': ranked} AS mention
    FROM find_mentions JOIN matches USING (surface_key)
)
SELECT application_id, record_no,
       coalesce(list(mention ORDER BY start_pos) FILTER (field = 'title'), []) AS title_annotations,
       coalesce(list(mention ORDER BY start_pos) FILTER (field = 'abstract'), []) AS abstract_annotations
FROM project_texts
LEFT JOIN mentions USING (application_id, record_no)
GROUP BY application_id, record_no
