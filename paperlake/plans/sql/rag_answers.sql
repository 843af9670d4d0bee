-- Packed prompts of lexical-es with the offline generator's answer: the first packed passage.
WITH f AS (SELECT regexp_extract(entry_id, '^.*/abs/(.*)$', 1) AS paper_id, regexp_replace(summary, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS passage
           FROM feed_entries QUALIFY row_number() OVER (PARTITION BY regexp_extract(entry_id, '^.*/abs/(.*)$', 1) ORDER BY harvested_at DESC) = 1),
r AS (SELECT DISTINCT query_id, paper_id, score, rank FROM system_runs WHERE run_name = 'lexical-es'),
t AS (SELECT r.query_id, r.paper_id, f.passage, row_number() OVER (PARTITION BY r.query_id ORDER BY r.rank, r.paper_id) AS i FROM r JOIN f USING (paper_id) WHERE f.passage IS NOT NULL),
c AS (SELECT *, sum(length(passage)) OVER (PARTITION BY query_id ORDER BY i) AS total FROM t WHERE i <= 5),
kept AS (SELECT * FROM c WHERE total <= 4000),
q AS (SELECT DISTINCT query_id FROM r),
agg AS (SELECT query_id, list(paper_id ORDER BY i) AS ids, sum(length(passage)) AS n, arg_min(passage, i) AS first_passage,
               string_agg('[' || i || '] ' || passage, chr(10) || chr(10) ORDER BY i) AS body FROM kept GROUP BY query_id)
SELECT q.query_id, coalesce(agg.ids, []) AS paper_ids,
       'Answer the question using only the passages below.' || chr(10) || chr(10) || 'Question: ' || coalesce(s.text, '')
       || chr(10) || chr(10) || 'Passages:' || chr(10) || coalesce(agg.body, '') AS prompt,
       coalesce(agg.first_passage, '') AS answer
FROM q LEFT JOIN agg USING (query_id) LEFT JOIN search_queries s USING (query_id)
