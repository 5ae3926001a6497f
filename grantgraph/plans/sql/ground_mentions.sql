-- uses: find_mentions, lexicon_candidates
SELECT application_id, record_no, field, start_pos, match_rank, db, id, entry_name, weight AS score
FROM find_mentions
JOIN lexicon_candidates USING (surface_key)
