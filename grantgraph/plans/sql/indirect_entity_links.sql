-- uses: entity_pair_counts
WITH partners AS (SELECT * FROM entity_pair_counts WHERE n_projects >= 5 AND n_projects * n_total >= 2 * n_a * n_b)
SELECT far.entity_b AS entity_id, coalesce(any_value(direct.n_projects), 0) AS n_direct, count(*) AS n_bridges,
       sum(least(near.n_projects, far.n_projects))::BIGINT AS support,
       first(near.entity_b ORDER BY least(near.n_projects, far.n_projects) DESC, near.entity_b) AS best_bridge
FROM partners near
JOIN partners far ON far.entity_a = near.entity_b
LEFT JOIN entity_pair_counts direct ON direct.entity_a = near.entity_a AND direct.entity_b = far.entity_b
WHERE near.entity_a = 'chmx:3' AND far.entity_b <> 'chmx:3'
  AND far.entity_b NOT IN (SELECT entity_b FROM partners WHERE entity_a = 'chmx:3')
GROUP BY far.entity_b
