-- uses: outcome_links
SELECT DISTINCT dst AS id, label, name FROM outcome_links WHERE label <> 'Publication'
UNION ALL
SELECT dst, label, name FROM outcome_links WHERE label = 'Publication'
