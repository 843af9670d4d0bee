-- Min-max fusion (alpha 0.5) of lexical-es and dense-mrl, top 100 per query.
WITH lx AS (SELECT DISTINCT query_id, paper_id, score, rank FROM system_runs WHERE run_name = 'lexical-es'),
dn AS (SELECT DISTINCT query_id, paper_id, score, rank FROM system_runs WHERE run_name = 'dense-mrl'), sl AS (SELECT query_id, paper_id, CASE WHEN max(score) OVER w = min(score) OVER w THEN 1.0 ELSE (score - min(score) OVER w) / (max(score) OVER w - min(score) OVER w) END AS s FROM lx WINDOW w AS (PARTITION BY query_id)),
sd AS (SELECT query_id, paper_id, CASE WHEN max(score) OVER w = min(score) OVER w THEN 1.0 ELSE (score - min(score) OVER w) / (max(score) OVER w - min(score) OVER w) END AS s FROM dn WINDOW w AS (PARTITION BY query_id)),
c AS (SELECT coalesce(sl.query_id, sd.query_id) AS query_id, coalesce(sl.paper_id, sd.paper_id) AS paper_id, coalesce(sl.s, 0) AS lex, coalesce(sd.s, 0) AS den
      FROM sl FULL JOIN sd ON sl.query_id = sd.query_id AND sl.paper_id = sd.paper_id),
k AS (SELECT query_id, paper_id, 0.5 * den + 0.5 * lex AS score, row_number() OVER (PARTITION BY query_id ORDER BY round(0.5 * den + 0.5 * lex, 6) DESC, paper_id) AS rank FROM c)
SELECT query_id, paper_id, score, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 100
