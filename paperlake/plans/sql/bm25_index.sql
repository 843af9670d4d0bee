-- Postings of the title-and-abstract corpus.
WITH e AS (SELECT *, regexp_extract(entry_id, '^.*/abs/(.*)$', 1) AS sid FROM feed_entries),
i AS (SELECT *, regexp_replace(sid, 'v[0-9]+$', '') AS base_id,
             CASE WHEN regexp_matches(sid, 'v[0-9]+$') THEN CAST(regexp_extract(sid, 'v([0-9]+)$', 1) AS INTEGER) END AS version FROM e),
l AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY base_id ORDER BY version DESC NULLS LAST, updated DESC NULLS LAST, harvested_at DESC NULLS LAST) = 1), d AS (SELECT sid AS paper_id, coalesce(title, '') || ' ' || coalesce(summary, '') AS text FROM l),
tk AS (SELECT paper_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS toks FROM d),
occ AS (SELECT paper_id, CAST(len(toks) AS BIGINT) AS dl, unnest(toks) AS term FROM tk),
post AS (SELECT term, paper_id, count(*) AS tf, dl FROM occ GROUP BY ALL),
nd AS (SELECT count(DISTINCT paper_id) AS n, avg(dl) AS avgdl FROM (SELECT DISTINCT paper_id, dl FROM post)),
tdf AS (SELECT term, count(*) AS df, sum(tf) AS cf FROM post GROUP BY term)
SELECT term, paper_id, CAST(tf AS BIGINT) AS tf, dl FROM post
