-- uses: term_edges, link_edges, load_graph_nodes
SELECT src, dst, type, count(*) AS n_edges
FROM (SELECT src, dst, type FROM term_edges UNION ALL SELECT src, dst, type FROM link_edges)
WHERE src IN (SELECT id FROM load_graph_nodes) AND dst IN (SELECT id FROM load_graph_nodes)
GROUP BY ALL
