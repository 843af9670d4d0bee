-- One row per paper: the kept version and counts of versions and rows.
WITH e AS (SELECT *, regexp_extract(entry_id, '^.*/abs/(.*)$', 1) AS sid FROM feed_entries),
i AS (SELECT *, regexp_replace(sid, 'v[0-9]+$', '') AS base_id,
             CASE WHEN regexp_matches(sid, 'v[0-9]+$') THEN CAST(regexp_extract(sid, 'v([0-9]+)$', 1) AS INTEGER) END AS version FROM e),
l AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY base_id ORDER BY version DESC NULLS LAST, updated DESC NULLS LAST, harvested_at DESC NULLS LAST) = 1), c AS (SELECT base_id, count(DISTINCT version) AS n_versions, count(*) AS n_rows FROM i GROUP BY base_id)
SELECT l.base_id, l.sid AS paper_id, l.version, l.updated, CAST(c.n_versions AS INTEGER) AS n_versions, c.n_rows
FROM l JOIN c USING (base_id)
