-- uses: current_projects, project_texts, ground_mentions, application_entities
SELECT fy, count(*) AS n_applications, count(has_abstract) AS n_titled,
       count(*) FILTER (has_abstract) AS n_with_abstract, count(*) FILTER (annotatable) AS n_annotatable,
       count(*) FILTER (application_id IN (SELECT application_id FROM application_entities)) AS n_with_entity,
       coalesce(sum(firsts), 0)::BIGINT AS n_mentions, coalesce(sum(seconds), 0)::BIGINT AS n_ambiguous
FROM current_projects
LEFT JOIN (SELECT application_id, count(abstract_text) > 0 AS has_abstract, bool_or(annotatable) AS annotatable
           FROM project_texts GROUP BY ALL) USING (application_id)
LEFT JOIN (SELECT application_id, count(*) FILTER (match_rank = 1) AS firsts, count(*) FILTER (match_rank = 2) AS seconds
           FROM ground_mentions GROUP BY ALL) USING (application_id)
GROUP BY fy
