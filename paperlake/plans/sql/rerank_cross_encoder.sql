-- Token-overlap rescoring of lexical-es candidates (rank <= 100), top 10 per query.
WITH f AS (SELECT regexp_extract(entry_id, '^.*/abs/(.*)$', 1) AS paper_id, coalesce(title, '') || ' ' || coalesce(summary, '') AS doc
           FROM feed_entries QUALIFY row_number() OVER (PARTITION BY regexp_extract(entry_id, '^.*/abs/(.*)$', 1) ORDER BY harvested_at DESC) = 1),
c AS (SELECT DISTINCT query_id, paper_id FROM system_runs WHERE run_name = 'lexical-es' AND rank <= 100),
p AS (SELECT c.query_id, c.paper_id, list_distinct(regexp_extract_all(lower(q.text), '[\p{L}\p{N}]+')) AS qt,
             list_distinct(regexp_extract_all(lower(f.doc), '[\p{L}\p{N}]+')) AS dt
      FROM c JOIN f USING (paper_id) JOIN search_queries q USING (query_id)),
s AS (SELECT query_id, paper_id, len(list_intersect(qt, dt))::DOUBLE / len(qt) AS score FROM p WHERE len(qt) > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, paper_id) AS rank FROM s)
SELECT query_id, paper_id, score, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 10
