-- Cached ids of an older version than the paper's latest.
WITH e AS (SELECT *, regexp_extract(entry_id, '^.*/abs/(.*)$', 1) AS sid FROM feed_entries),
i AS (SELECT *, regexp_replace(sid, 'v[0-9]+$', '') AS base_id,
             CASE WHEN regexp_matches(sid, 'v[0-9]+$') THEN CAST(regexp_extract(sid, 'v([0-9]+)$', 1) AS INTEGER) END AS version FROM e),
l AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY base_id ORDER BY version DESC NULLS LAST, updated DESC NULLS LAST, harvested_at DESC NULLS LAST) = 1), c AS (SELECT DISTINCT paper_id AS cached_id, regexp_replace(paper_id, 'v[0-9]+$', '') AS base_id,
            CASE WHEN regexp_matches(paper_id, 'v[0-9]+$') THEN CAST(regexp_extract(paper_id, 'v([0-9]+)$', 1) AS INTEGER) END AS cached_version
            FROM page_texts)
SELECT c.cached_id, l.sid AS latest_id, c.cached_version, l.version AS latest_version
FROM c JOIN l USING (base_id) WHERE coalesce(c.cached_version, -1) < l.version
