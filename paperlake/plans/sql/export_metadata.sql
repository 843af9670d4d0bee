-- Latest metadata record per paper.
WITH e AS (SELECT *, regexp_extract(entry_id, '^.*/abs/(.*)$', 1) AS sid FROM feed_entries),
i AS (SELECT *, regexp_replace(sid, 'v[0-9]+$', '') AS base_id,
             CASE WHEN regexp_matches(sid, 'v[0-9]+$') THEN CAST(regexp_extract(sid, 'v([0-9]+)$', 1) AS INTEGER) END AS version FROM e),
l AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY base_id ORDER BY version DESC NULLS LAST, updated DESC NULLS LAST, harvested_at DESC NULLS LAST) = 1)
SELECT sid AS paper_id, title, coalesce(array_to_string([a.name FOR a IN authors], ', '), '') AS authors, summary AS abstract, primary_category, array_to_string(categories, ', ') AS categories, published, updated, pdf_url, entry_id, 'arxiv' AS source FROM l
