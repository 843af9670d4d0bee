-- Union of the lexical and dense lists with both sides' scores and ranks.
WITH lx AS (SELECT DISTINCT query_id, paper_id, score, rank FROM system_runs WHERE run_name = 'lexical-es'),
dn AS (SELECT DISTINCT query_id, paper_id, score, rank FROM system_runs WHERE run_name = 'dense-mrl')
SELECT coalesce(lx.query_id, dn.query_id) AS query_id, coalesce(lx.paper_id, dn.paper_id) AS paper_id,
       lx.score AS lexical_score, lx.rank AS lexical_rank, dn.score AS dense_score, dn.rank AS dense_rank
FROM lx FULL JOIN dn ON lx.query_id = dn.query_id AND lx.paper_id = dn.paper_id
