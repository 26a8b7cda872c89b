WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
  ) AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
  FROM split WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), pairs AS (
  SELECT a.doc_id, b.doc_id AS other_id, count(*) AS overlap
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
  SELECT pairs.doc_id, other_id
  FROM pairs JOIN sizes a ON a.doc_id = pairs.doc_id JOIN sizes b ON b.doc_id = other_id
  WHERE 100 * overlap >= 75 * (a.size + b.size - overlap)
), reach(doc_id, reached_id) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT links.doc_id, reached_id FROM reach JOIN links ON links.other_id = reach.doc_id WHERE reached_id < links.doc_id
)
SELECT d.doc_id,
       coalesce(size, 0) AS n_shingles,
       (SELECT min(reached_id) FROM reach WHERE reach.doc_id = d.doc_id) AS component_id
FROM documents d LEFT JOIN sizes USING (doc_id)
