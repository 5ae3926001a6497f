-- uses: load_graph_nodes, load_graph_edges
SELECT label, degree, count(*) AS n_nodes, sum(n_ends)::BIGINT AS n_edge_ends
FROM (SELECT id, label, count(DISTINCT other) AS degree, coalesce(sum(n_edges), 0) AS n_ends
      FROM load_graph_nodes
      LEFT JOIN (SELECT src AS id, dst AS other, n_edges FROM load_graph_edges
                 UNION ALL SELECT dst, src, n_edges FROM load_graph_edges) USING (id)
      GROUP BY id, label)
GROUP BY label, degree
