-- Latest metadata with the cached text of that exact version.
WITH e AS (SELECT *, regexp_extract(entry_id, '^.*/abs/(.*)$', 1) AS sid FROM feed_entries),
i AS (SELECT *, regexp_replace(sid, 'v[0-9]+$', '') AS base_id,
             CASE WHEN regexp_matches(sid, 'v[0-9]+$') THEN CAST(regexp_extract(sid, 'v([0-9]+)$', 1) AS INTEGER) END AS version FROM e),
l AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY base_id ORDER BY version DESC NULLS LAST, updated DESC NULLS LAST, harvested_at DESC NULLS LAST) = 1), p AS (SELECT DISTINCT paper_id, page_no, coalesce(text, '') AS text FROM page_texts),
o AS (SELECT *, coalesce(sum(length(text) + 1) OVER (PARTITION BY paper_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM p),
t AS (SELECT paper_id, string_agg(text, chr(10) ORDER BY page_no) AS raw_text, CAST(count(*) AS INTEGER) AS n_pages,
             list(CAST(start AS INTEGER) ORDER BY page_no) AS page_starts FROM o GROUP BY paper_id)
SELECT sid AS paper_id, title, coalesce(array_to_string([a.name FOR a IN authors], ', '), '') AS authors, summary AS abstract, primary_category, array_to_string(categories, ', ') AS categories, published, updated, pdf_url, entry_id, 'arxiv' AS source, t.raw_text FROM l JOIN t ON t.paper_id = l.sid
