-- Recall@50 of every run on every evaluated query.
WITH j AS (SELECT *, regexp_replace(paper_id, 'v[0-9]+$', '') AS base_id FROM judgments),
g AS (SELECT query_id, base_id, arg_max(rel, (judged_at, rel)) AS grade, count(*) AS n_judgments, count(DISTINCT rel) > 1 AS conflicting FROM j GROUP BY ALL),
evq AS (SELECT DISTINCT query_id FROM g WHERE grade > 0),
r AS (SELECT DISTINCT run_name, query_id, paper_id, score, rank FROM system_runs),
br AS (SELECT run_name, query_id, regexp_replace(paper_id, 'v[0-9]+$', '') AS base_id, min(rank) AS rank FROM r GROUP BY ALL),
pairs AS (SELECT n.run_name, q.query_id FROM (SELECT DISTINCT run_name FROM r) n, evq q), nrel AS (SELECT query_id, count(*) AS n FROM g WHERE grade > 0 GROUP BY ALL),
hits AS (SELECT br.run_name, br.query_id, count(*) AS h FROM br JOIN g USING (query_id, base_id) WHERE g.grade > 0 AND br.rank <= 50 GROUP BY ALL),
rc AS (SELECT pairs.run_name, pairs.query_id, coalesce(hits.h, 0)::DOUBLE / nrel.n AS recall FROM pairs LEFT JOIN hits USING (run_name, query_id) JOIN nrel USING (query_id))
SELECT run_name, query_id, recall FROM rc
