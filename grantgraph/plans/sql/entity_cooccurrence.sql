-- uses: entity_pair_counts
SELECT entity_a, entity_b, n_projects, n_a, n_b, n_projects * n_total / (n_a * n_b) AS lift
FROM entity_pair_counts
WHERE entity_a < entity_b AND n_projects >= 5
