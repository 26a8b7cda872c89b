WITH RECURSIVE links AS (SELECT DISTINCT * FROM hier WHERE parent_id <> child_id),
paths (nodes) AS (
    SELECT [parent_id, child_id] FROM links
    UNION ALL
    SELECT list_append(nodes, child_id) FROM paths JOIN links ON parent_id = nodes[-1] WHERE child_id NOT IN nodes
)
SELECT nodes[-1] AS child_id, nodes[1] AS root_id, (len(nodes) - 1)::INTEGER AS depth FROM paths
ORDER BY root_id, depth, child_id
