-- uses: load_graph_edges, load_graph_nodes, project_nodes
WITH seeds AS (
    SELECT 'topic' AS part, src FROM load_graph_edges WHERE dst = 'chmx:3'
    UNION SELECT 'institute', id FROM project_nodes WHERE administering_ic = 'KA'
), inside AS (
    SELECT part, id, sum(n_edges)::BIGINT AS n_edges
    FROM (SELECT part, unnest([src, dst]) AS id, n_edges FROM seeds JOIN load_graph_edges USING (src)
          UNION ALL SELECT part, src, 0 FROM seeds)
    GROUP BY ALL
), whole AS (
    SELECT id, sum(n_edges)::BIGINT AS n_loaded
    FROM (SELECT unnest([src, dst]) AS id, n_edges FROM load_graph_edges)
    GROUP BY ALL
)
SELECT part, id, label, name, n_edges, coalesce(n_loaded, 0) - n_edges AS n_cut
FROM inside JOIN load_graph_nodes USING (id) LEFT JOIN whole USING (id)
