-- uses: application_entities, keyword_terms, project_texts
WITH links AS (
    SELECT application_id, entity_id, bool_or(by_tagger) AS tagged, bool_or(NOT by_tagger) AS keyword
    FROM (SELECT application_id, entity_id, true AS by_tagger FROM application_entities
          UNION ALL SELECT application_id, curie, false FROM keyword_terms WHERE curie IS NOT NULL)
    WHERE application_id IN (SELECT appl_id FROM project_records WHERE pref_terms IS NOT NULL)
      AND application_id IN (SELECT application_id FROM project_texts)
    GROUP BY ALL
)
SELECT entity_id, count(*) FILTER (tagged) AS n_tagged, count(*) FILTER (keyword) AS n_keyword,
       count(*) FILTER (tagged AND keyword) AS n_both,
       n_both / nullif(n_tagged, 0) AS precision, n_both / nullif(n_keyword, 0) AS recall
FROM links
GROUP BY entity_id
