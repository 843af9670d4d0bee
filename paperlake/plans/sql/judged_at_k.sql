-- Share of each run's top-10 rows that carry a judgment.
WITH r AS (SELECT DISTINCT run_name, query_id, paper_id, score, rank FROM system_runs),
jp AS (SELECT DISTINCT query_id, regexp_replace(paper_id, 'v[0-9]+$', '') AS base_id FROM judgments),
f AS (SELECT r.*, jp.base_id IS NOT NULL AS judged FROM r LEFT JOIN jp ON jp.query_id = r.query_id AND jp.base_id = regexp_replace(r.paper_id, 'v[0-9]+$', ''))
SELECT run_name, query_id, CAST(count(*) FILTER (WHERE rank <= 10) AS INTEGER) AS n,
       CASE WHEN count(*) FILTER (WHERE rank <= 10) > 0 THEN (count(*) FILTER (WHERE rank <= 10 AND judged))::DOUBLE / count(*) FILTER (WHERE rank <= 10) END AS judged
FROM f GROUP BY ALL
