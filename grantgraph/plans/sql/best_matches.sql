-- uses: find_mentions, lexicon_candidates
SELECT * FROM find_mentions JOIN lexicon_candidates USING (surface_key) WHERE match_rank = 1
