-- Health counts of stored encodings per source and model.
SELECT 'paper_vectors' AS source, model, count(*) AS n_rows, count(DISTINCT paper_id) AS n_ids,
  count(*) FILTER (WHERE vnull) AS n_null, count(*) FILTER (WHERE NOT vnull AND wrong) AS n_wrong_dim,
  count(*) FILTER (WHERE NOT vnull AND zero) AS n_zero, count(*) FILTER (WHERE NOT vnull AND NOT zero AND notunit) AS n_not_unit,
  (SELECT count(*) FROM (SELECT paper_id FROM paper_vectors x WHERE x.model = f.model GROUP BY paper_id HAVING count(*) > 1)) AS n_repeated_ids
FROM (SELECT paper_id, model,
   CASE WHEN model = 'mrl-256' THEN embedding IS NULL ELSE token_embeddings IS NULL END AS vnull,
   CASE WHEN model = 'mrl-256' THEN len(embedding) <> 256 ELSE len(list_filter(token_embeddings, lambda t: coalesce(len(t), -1) <> 16)) > 0 END AS wrong,
   CASE WHEN model = 'mrl-256' THEN len(list_filter(embedding, lambda x: x <> 0)) = 0
        ELSE len(list_filter(token_embeddings, lambda t: len(list_filter(t, lambda x: x <> 0)) = 0)) > 0 END AS zero,
   CASE WHEN model = 'mrl-256' THEN abs(sqrt(list_inner_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) - 1) > 1e-3
        ELSE len(list_filter(token_embeddings, lambda t: abs(sqrt(list_inner_product(CAST(t AS DOUBLE[]), CAST(t AS DOUBLE[]))) - 1) > 1e-3)) > 0 END AS notunit
 FROM paper_vectors) f GROUP BY model
UNION ALL
SELECT 'query_vectors' AS source, model, count(*) AS n_rows, count(DISTINCT query_id) AS n_ids,
  count(*) FILTER (WHERE vnull) AS n_null, count(*) FILTER (WHERE NOT vnull AND wrong) AS n_wrong_dim,
  count(*) FILTER (WHERE NOT vnull AND zero) AS n_zero, count(*) FILTER (WHERE NOT vnull AND NOT zero AND notunit) AS n_not_unit,
  (SELECT count(*) FROM (SELECT query_id FROM query_vectors x WHERE x.model = f.model GROUP BY query_id HAVING count(*) > 1)) AS n_repeated_ids
FROM (SELECT query_id, model,
   CASE WHEN model = 'mrl-256' THEN embedding IS NULL ELSE token_embeddings IS NULL END AS vnull,
   CASE WHEN model = 'mrl-256' THEN len(embedding) <> 256 ELSE len(list_filter(token_embeddings, lambda t: coalesce(len(t), -1) <> 16)) > 0 END AS wrong,
   CASE WHEN model = 'mrl-256' THEN len(list_filter(embedding, lambda x: x <> 0)) = 0
        ELSE len(list_filter(token_embeddings, lambda t: len(list_filter(t, lambda x: x <> 0)) = 0)) > 0 END AS zero,
   CASE WHEN model = 'mrl-256' THEN abs(sqrt(list_inner_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) - 1) > 1e-3
        ELSE len(list_filter(token_embeddings, lambda t: abs(sqrt(list_inner_product(CAST(t AS DOUBLE[]), CAST(t AS DOUBLE[]))) - 1) > 1e-3)) > 0 END AS notunit
 FROM query_vectors) f GROUP BY model
