-- uses: entity_pair_counts
SELECT entity_a, entity_b, n_projects, n_total
FROM entity_pair_counts
WHERE entity_a < entity_b AND 200 * n_projects >= n_total
