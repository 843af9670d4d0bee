-- Per-query nDCG@10 of dense-mrl against lexical-es.
WITH j AS (SELECT *, regexp_replace(paper_id, 'v[0-9]+$', '') AS base_id FROM judgments),
g AS (SELECT query_id, base_id, arg_max(rel, (judged_at, rel)) AS grade, count(*) AS n_judgments, count(DISTINCT rel) > 1 AS conflicting FROM j GROUP BY ALL),
evq AS (SELECT DISTINCT query_id FROM g WHERE grade > 0),
r AS (SELECT DISTINCT run_name, query_id, paper_id, score, rank FROM system_runs),
br AS (SELECT run_name, query_id, regexp_replace(paper_id, 'v[0-9]+$', '') AS base_id, min(rank) AS rank FROM r GROUP BY ALL),
pairs AS (SELECT n.run_name, q.query_id FROM (SELECT DISTINCT run_name FROM r) n, evq q), dcg AS (SELECT br.run_name, br.query_id, sum(coalesce(g.grade, 0) / log2(br.rank + 1)) AS dcg FROM br LEFT JOIN g USING (query_id, base_id) WHERE br.rank <= 10 GROUP BY ALL),
ig AS (SELECT query_id, grade, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS i FROM g WHERE grade > 0),
idcg AS (SELECT query_id, sum(grade / log2(i + 1)) AS idcg FROM ig WHERE i <= 10 GROUP BY ALL),
nd AS (SELECT pairs.run_name, pairs.query_id, coalesce(dcg.dcg, 0) / idcg.idcg AS ndcg FROM pairs LEFT JOIN dcg USING (run_name, query_id) JOIN idcg USING (query_id)), a AS (SELECT query_id, ndcg FROM nd WHERE run_name = 'dense-mrl'), b AS (SELECT query_id, ndcg FROM nd WHERE run_name = 'lexical-es')
SELECT query_id, coalesce(a.ndcg, 0) AS ndcg_a, coalesce(b.ndcg, 0) AS ndcg_b, coalesce(a.ndcg, 0) - coalesce(b.ndcg, 0) AS delta,
       CASE WHEN coalesce(a.ndcg, 0) - coalesce(b.ndcg, 0) > 1e-9 THEN 'win' WHEN coalesce(a.ndcg, 0) - coalesce(b.ndcg, 0) < -1e-9 THEN 'loss' ELSE 'tie' END AS outcome
FROM a FULL JOIN b USING (query_id)
