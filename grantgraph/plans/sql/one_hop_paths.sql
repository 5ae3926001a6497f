-- uses: load_graph_nodes, load_graph_edges
SELECT (row_number() OVER (ORDER BY src, type, dst))::INT AS position, src, a.label AS src_label, a.name AS src_name,
       type, dst, b.label AS dst_label, b.name AS dst_name
FROM (SELECT *, unnest(range(n_edges)) FROM load_graph_edges)
JOIN load_graph_nodes a ON a.id = src
JOIN load_graph_nodes b ON b.id = dst
QUALIFY position <= 25
