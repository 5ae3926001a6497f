-- uses: text_mentions, lexicon_candidates
SELECT file_year, curie AS entity_id, count(DISTINCT row_no) AS n_abstracts, count(*) AS n_mentions
FROM abstracts
JOIN text_mentions ON digest = md5(abstract_text)
JOIN lexicon_candidates USING (surface_key)
WHERE length(abstract_text) >= 10 AND match_rank = 1 AND curie IS NOT NULL
GROUP BY file_year, curie
