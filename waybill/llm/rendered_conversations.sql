WITH turns AS (
  SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
  FROM conversations WHERE conv_id IS NOT NULL
), placed AS (
  SELECT *,
         '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS rendered,
         row_number() OVER (
           PARTITION BY conv_id ORDER BY turn NULLS LAST, md5(length(role) || ':' || role || ':' || text)
         ) AS position
  FROM turns
), whole AS (
  SELECT conv_id, list([role, text] ORDER BY position) AS said FROM placed GROUP BY conv_id
), maximal AS (
  SELECT conv_id FROM whole a
  WHERE NOT EXISTS (
    SELECT 1 FROM whole b
    WHERE b.said[1] = a.said[1] AND b.said[1:len(a.said)] = a.said AND (len(b.said) > len(a.said) OR b.conv_id < a.conv_id)
  )
), parted AS (
  SELECT *,
         greatest(
           coalesce(max(position) FILTER (role <> 'assistant') OVER (PARTITION BY conv_id ORDER BY position), 1) - 1,
           position - 1000
         ) // 1000 AS part
  FROM placed
), measured AS (
  SELECT *, length(text) + 11 AS body, sum(length(rendered)) OVER (PARTITION BY conv_id, part ORDER BY position) AS ends_at
  FROM parted SEMI JOIN maximal USING (conv_id)
)
SELECT conv_id, part, count(*) AS n_turns,
       string_agg(rendered, '' ORDER BY position) AS text,
       coalesce(string_agg((ends_at - body) || '-' || ends_at, ',' ORDER BY position) FILTER (role = 'assistant'), '') AS trained_spans,
       coalesce(sum(body) FILTER (role = 'assistant'), 0)::BIGINT AS trained_chars
FROM measured GROUP BY conv_id, part
