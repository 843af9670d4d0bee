-- Metadata of every found id line.
WITH e AS (SELECT *, regexp_extract(entry_id, '^.*/abs/(.*)$', 1) AS sid FROM feed_entries),
i AS (SELECT *, regexp_replace(sid, 'v[0-9]+$', '') AS base_id,
             CASE WHEN regexp_matches(sid, 'v[0-9]+$') THEN CAST(regexp_extract(sid, 'v([0-9]+)$', 1) AS INTEGER) END AS version FROM e),
l AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY base_id ORDER BY version DESC NULLS LAST, updated DESC NULLS LAST, harvested_at DESC NULLS LAST) = 1), ids AS (
  SELECT list_name, line_no, regexp_replace(line, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS id FROM id_lines
  WHERE regexp_replace(line, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''),
k AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY sid ORDER BY harvested_at DESC) = 1),
m AS (SELECT ids.*, CASE WHEN regexp_matches(ids.id, 'v[0-9]+$') THEN ids.id ELSE (SELECT l.sid FROM l WHERE l.base_id = ids.id) END AS mid FROM ids)
SELECT m.list_name, m.line_no, sid AS paper_id, title, coalesce(array_to_string([a.name FOR a IN authors], ', '), '') AS authors, summary AS abstract, primary_category, array_to_string(categories, ', ') AS categories, published, updated, pdf_url, entry_id, 'arxiv' AS source FROM m JOIN k ON k.sid = m.mid
