-- Newest 1000 papers by first submission, ranked.
WITH e AS (SELECT *, regexp_extract(entry_id, '^.*/abs/(.*)$', 1) AS sid FROM feed_entries),
i AS (SELECT *, regexp_replace(sid, 'v[0-9]+$', '') AS base_id,
             CASE WHEN regexp_matches(sid, 'v[0-9]+$') THEN CAST(regexp_extract(sid, 'v([0-9]+)$', 1) AS INTEGER) END AS version FROM e),
l AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY base_id ORDER BY version DESC NULLS LAST, updated DESC NULLS LAST, harvested_at DESC NULLS LAST) = 1)
SELECT CAST(row_number() OVER (ORDER BY published DESC NULLS LAST, sid) AS INTEGER) AS rank, sid AS paper_id, published, primary_category
FROM l ORDER BY published DESC NULLS LAST, sid LIMIT 1000
