WITH RECURSIVE facts AS (SELECT DISTINCT s, o FROM triple WHERE p = 'isA' AND s <> o),
chains (terms) AS (
    SELECT [s, o] FROM facts SEMI JOIN vehicles ON s = model
    UNION ALL
    SELECT list_append(terms, o) FROM chains JOIN facts ON s = terms[-1] WHERE NOT list_contains(terms, o)
)
SELECT vehicle_id, terms[-1] AS label, min(len(terms) - 1)::INTEGER AS depth
FROM vehicles LEFT JOIN chains ON terms[1] = model
GROUP BY ALL
