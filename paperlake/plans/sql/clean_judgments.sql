-- One grade per query and base id with conflict and corpus flags.
WITH j AS (SELECT *, regexp_replace(paper_id, 'v[0-9]+$', '') AS base_id FROM judgments),
g AS (SELECT query_id, base_id, arg_max(rel, (judged_at, rel)) AS grade, count(*) AS n_judgments, count(DISTINCT rel) > 1 AS conflicting FROM j GROUP BY ALL),
evq AS (SELECT DISTINCT query_id FROM g WHERE grade > 0),
r AS (SELECT DISTINCT run_name, query_id, paper_id, score, rank FROM system_runs),
br AS (SELECT run_name, query_id, regexp_replace(paper_id, 'v[0-9]+$', '') AS base_id, min(rank) AS rank FROM r GROUP BY ALL),
pairs AS (SELECT n.run_name, q.query_id FROM (SELECT DISTINCT run_name FROM r) n, evq q), c AS (SELECT DISTINCT regexp_replace(regexp_extract(entry_id, '^.*/abs/(.*)$', 1), 'v[0-9]+$', '') AS base_id FROM feed_entries)
SELECT query_id, base_id, grade, n_judgments, conflicting, base_id IN (SELECT base_id FROM c) AS in_corpus FROM g
