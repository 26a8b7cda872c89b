-- Lists every pair of an ancestor and a descendant, which the job itself avoids.
WITH RECURSIVE reach (above, below) AS (
    SELECT parent_id, child_id FROM hier
    UNION
    SELECT above, child_id FROM reach JOIN hier ON parent_id = below
)
SELECT down.above AS node_id, min(down.below) AS group_id, count(*) AS group_size
FROM reach down JOIN reach up ON down.above = up.below AND down.below = up.above
GROUP BY node_id
