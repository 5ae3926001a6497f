-- uses: project_texts, text_mentions
SELECT application_id, record_no, field, start_pos, end_pos, mention_text, surface_key
FROM (SELECT application_id, record_no, 'title' AS field, md5(project_title) AS digest FROM project_texts
      UNION ALL
      SELECT application_id, record_no, 'abstract', md5(abstract_text) FROM project_texts WHERE annotatable)
JOIN text_mentions USING (digest)
