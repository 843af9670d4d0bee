-- Mean nDCG@10 of min-max fusion for each alpha, and the best alpha.
WITH lx AS (SELECT DISTINCT query_id, paper_id, score, rank FROM system_runs WHERE run_name = 'lexical-es'),
dn AS (SELECT DISTINCT query_id, paper_id, score, rank FROM system_runs WHERE run_name = 'dense-mrl'), sl AS (SELECT query_id, paper_id, CASE WHEN max(score) OVER w = min(score) OVER w THEN 1.0 ELSE (score - min(score) OVER w) / (max(score) OVER w - min(score) OVER w) END AS s FROM lx WINDOW w AS (PARTITION BY query_id)),
sd AS (SELECT query_id, paper_id, CASE WHEN max(score) OVER w = min(score) OVER w THEN 1.0 ELSE (score - min(score) OVER w) / (max(score) OVER w - min(score) OVER w) END AS s FROM dn WINDOW w AS (PARTITION BY query_id)),
c AS (SELECT coalesce(sl.query_id, sd.query_id) AS query_id, coalesce(sl.paper_id, sd.paper_id) AS paper_id, coalesce(sl.s, 0) AS lex, coalesce(sd.s, 0) AS den
      FROM sl FULL JOIN sd ON sl.query_id = sd.query_id AND sl.paper_id = sd.paper_id),
j AS (SELECT *, regexp_replace(paper_id, 'v[0-9]+$', '') AS base_id FROM judgments),
g AS (SELECT query_id, base_id, arg_max(rel, (judged_at, rel)) AS grade FROM j GROUP BY ALL),
evq AS (SELECT DISTINCT query_id FROM g WHERE grade > 0),
a AS (SELECT unnest([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS alpha),
fz AS (SELECT a.alpha, c.query_id, c.paper_id, row_number() OVER (PARTITION BY a.alpha, c.query_id ORDER BY round(a.alpha * den + (1 - a.alpha) * lex, 6) DESC, c.paper_id) AS rank FROM c, a),
br AS (SELECT alpha, query_id, regexp_replace(paper_id, 'v[0-9]+$', '') AS base_id, min(rank) AS rank FROM fz GROUP BY ALL),
dcg AS (SELECT br.alpha, br.query_id, sum(coalesce(g.grade, 0) / log2(br.rank + 1)) AS dcg FROM br LEFT JOIN g USING (query_id, base_id) WHERE br.rank <= 10 GROUP BY ALL),
ig AS (SELECT query_id, grade, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS i FROM g WHERE grade > 0),
idcg AS (SELECT query_id, sum(grade / log2(i + 1)) AS idcg FROM ig WHERE i <= 10 GROUP BY ALL),
nd AS (SELECT a.alpha, evq.query_id, coalesce(dcg.dcg, 0) / idcg.idcg AS ndcg FROM a CROSS JOIN evq LEFT JOIN dcg ON dcg.alpha = a.alpha AND dcg.query_id = evq.query_id JOIN idcg ON idcg.query_id = evq.query_id),
m AS (SELECT alpha, avg(ndcg) AS mean_ndcg FROM nd GROUP BY alpha)
SELECT CAST(alpha AS DOUBLE) AS alpha, mean_ndcg, alpha = (SELECT alpha FROM m ORDER BY mean_ndcg DESC, alpha LIMIT 1) AS chosen FROM m
