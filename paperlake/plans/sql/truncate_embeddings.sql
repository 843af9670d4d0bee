-- First 64 values of each usable paper vector, renormalised.
WITH pv AS (SELECT paper_id, arg_max(CAST(embedding AS DOUBLE[]), encoded_at) AS v FROM paper_vectors WHERE model = 'mrl-256' AND embedding IS NOT NULL GROUP BY paper_id),
qv AS (SELECT query_id, arg_max(CAST(embedding AS DOUBLE[]), encoded_at) AS v FROM query_vectors WHERE model = 'mrl-256' AND embedding IS NOT NULL GROUP BY query_id),
pu AS (SELECT * FROM pv WHERE list_inner_product(v, v) > 0), qu AS (SELECT * FROM qv WHERE list_inner_product(v, v) > 0), t AS (SELECT paper_id, v[1:64] AS p FROM pu)
SELECT paper_id, CASE WHEN list_inner_product(p, p) > 0 THEN CAST(list_transform(p, lambda x: x / sqrt(list_inner_product(p, p))) AS FLOAT[]) END AS embedding FROM t
