WITH RECURSIVE facts AS (SELECT DISTINCT s, o FROM triple WHERE p = 'isA' AND s <> o),
chains (terms) AS (
    SELECT [s, o] FROM facts
    UNION ALL
    SELECT list_append(terms, o) FROM chains JOIN facts ON s = terms[-1] WHERE NOT list_contains(terms, o)
)
SELECT terms[1] AS subject, terms[-1] AS inferred_object, min(len(terms) - 1)::INTEGER AS depth FROM chains GROUP BY ALL
