-- uses: ranked_entries
SELECT * FROM ranked_entries WHERE surface_key NOT IN (SELECT word FROM stopwords)
