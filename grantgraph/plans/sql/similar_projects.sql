-- uses: project_similarities
SELECT application_a, application_b, n_shared, n_shared / n_either AS similarity
FROM project_similarities
WHERE application_a < application_b AND 10 * n_shared >= 7 * n_either
