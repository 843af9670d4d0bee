-- Normalised query text, blank flag and canonical id.
WITH n AS (SELECT query_id, lower(regexp_replace(regexp_replace(text, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS norm_text FROM search_queries)
SELECT query_id, norm_text, norm_text = '' AS is_blank,
       CASE WHEN norm_text <> '' THEN min(query_id) OVER (PARTITION BY norm_text) END AS canonical_query_id FROM n
