-- One row per paper version with its harvest span and latest flag.
WITH e AS (SELECT *, regexp_extract(entry_id, '^.*/abs/(.*)$', 1) AS sid FROM feed_entries),
i AS (SELECT *, regexp_replace(sid, 'v[0-9]+$', '') AS base_id,
             CASE WHEN regexp_matches(sid, 'v[0-9]+$') THEN CAST(regexp_extract(sid, 'v([0-9]+)$', 1) AS INTEGER) END AS version FROM e),
l AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY base_id ORDER BY version DESC NULLS LAST, updated DESC NULLS LAST, harvested_at DESC NULLS LAST) = 1), v AS (
  SELECT base_id, sid, version, arg_max(updated, harvested_at) AS updated, min(harvested_at) AS first_harvested,
         max(harvested_at) AS last_harvested, count(*) AS n_rows FROM i GROUP BY base_id, sid, version)
SELECT base_id, sid AS paper_id, version, updated, first_harvested, last_harvested, n_rows,
       coalesce(version = max(version) OVER (PARTITION BY base_id), false) AS is_latest
FROM v
