WITH feed AS (
    SELECT *, regexp_extract(entry_id, '.*/abs/(.*)$', 1) AS sid FROM feed_entries
), ided AS (
    SELECT *, regexp_replace(sid, 'v[0-9]+$', '') AS base, CAST(regexp_extract(sid, 'v([0-9]+)$', 1) AS INT) AS ver FROM feed
), kept AS (
    SELECT * FROM ided QUALIFY row_number() OVER (PARTITION BY base ORDER BY ver DESC, updated DESC, harvested_at DESC) = 1
), dense AS (
    SELECT paper_id, regexp_replace(paper_id, 'v[0-9]+$', '') AS base FROM (
        SELECT paper_id, arg_max(embedding, encoded_at) AS e FROM paper_vectors
        WHERE model = 'mrl-256' AND embedding IS NOT NULL GROUP BY paper_id)
    WHERE len(list_filter(e, lambda x: x <> 0)) > 0
), late AS (
    SELECT paper_id FROM (
        SELECT paper_id, arg_max(token_embeddings, encoded_at) AS e FROM paper_vectors
        WHERE model = 'late-16' AND token_embeddings IS NOT NULL GROUP BY paper_id)
    WHERE len(list_filter(flatten(e), lambda x: x <> 0)) > 0
), texts AS (
    SELECT DISTINCT paper_id FROM page_texts
    WHERE regexp_matches(text, '[^\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
)
SELECT sid AS paper_id,
       regexp_matches(coalesce(title, '') || ' ' || coalesce(summary, ''), '[\p{L}\p{N}]') AS in_lexical,
       sid IN (SELECT paper_id FROM dense) AS in_dense,
       sid IN (SELECT paper_id FROM late) AS in_late,
       sid IN (SELECT paper_id FROM texts) AS has_text,
       sid NOT IN (SELECT paper_id FROM dense) AND base IN (SELECT base FROM dense) AS other_version
FROM kept
