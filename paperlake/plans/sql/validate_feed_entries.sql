-- Distinct failing entries with sorted reasons and copy counts.
WITH e AS (SELECT *, regexp_extract(entry_id, '^.*/abs/(.*)$', 1) AS sid FROM feed_entries),
r AS (SELECT entry_id, harvested_at, list_sort(list_filter([
   CASE WHEN NOT (regexp_matches(sid, '^[0-9]{4}\.[0-9]{4,5}v[0-9]+$') OR regexp_matches(sid, '^[a-z-]+/[0-9]{7}v[0-9]+$')) THEN 'bad_id' END,
   CASE WHEN len(authors) = 0 THEN 'no_authors' END,
   CASE WHEN pdf_url IS NULL THEN 'no_pdf_url' END,
   CASE WHEN regexp_replace(coalesce(summary, ''), '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN 'no_summary' END,
   CASE WHEN title IS NULL OR regexp_replace(title, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN 'no_title' END,
   CASE WHEN NOT coalesce(list_contains(categories, primary_category), false) THEN 'primary_not_listed' END,
   CASE WHEN updated < published THEN 'updated_before_published' END], lambda x: x IS NOT NULL)) AS reasons FROM e)
SELECT entry_id, harvested_at, first(reasons) AS reasons, count(*) AS n_copies FROM r WHERE len(reasons) > 0 GROUP BY entry_id, harvested_at
