-- MaxSim rescoring of lexical-es candidates (rank <= 100) with late-16 token vectors, top 10.
WITH c AS (SELECT DISTINCT query_id, paper_id FROM system_runs WHERE run_name = 'lexical-es' AND rank <= 100),
pl AS (SELECT paper_id, arg_max(token_embeddings, encoded_at) AS t FROM paper_vectors WHERE model = 'late-16' AND token_embeddings IS NOT NULL GROUP BY paper_id),
ql AS (SELECT query_id, arg_max(token_embeddings, encoded_at) AS t FROM query_vectors WHERE model = 'late-16' AND token_embeddings IS NOT NULL GROUP BY query_id),
pt AS (SELECT paper_id, CAST(unnest(t) AS DOUBLE[]) AS v FROM pl), qt AS (SELECT query_id, generate_subscripts(t, 1) AS qi, CAST(unnest(t) AS DOUBLE[]) AS v FROM ql),
pn AS (SELECT paper_id, list_transform(v, lambda x: x / sqrt(list_inner_product(v, v))) AS v FROM pt WHERE list_inner_product(v, v) > 0),
qn AS (SELECT query_id, qi, list_transform(v, lambda x: x / sqrt(list_inner_product(v, v))) AS v FROM qt WHERE list_inner_product(v, v) > 0),
best AS (SELECT c.query_id, c.paper_id, qn.qi, max(list_inner_product(qn.v, pn.v)) AS m FROM c JOIN qn USING (query_id) JOIN pn USING (paper_id) GROUP BY ALL),
s AS (SELECT query_id, paper_id, sum(m) AS score FROM best GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, paper_id) AS rank FROM s)
SELECT query_id, paper_id, score, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 10
