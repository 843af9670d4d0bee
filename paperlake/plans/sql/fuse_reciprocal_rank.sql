-- Reciprocal rank fusion of lexical-es and dense-mrl, top 100 per query.
WITH lx AS (SELECT DISTINCT query_id, paper_id, score, rank FROM system_runs WHERE run_name = 'lexical-es'),
dn AS (SELECT DISTINCT query_id, paper_id, score, rank FROM system_runs WHERE run_name = 'dense-mrl'), u AS (SELECT query_id, paper_id, rank FROM lx UNION ALL SELECT query_id, paper_id, rank FROM dn),
f AS (SELECT query_id, paper_id, sum(1.0 / (60 + rank)) AS score FROM u GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, paper_id) AS rank FROM f)
SELECT query_id, paper_id, score, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 100
