-- File-safe names shared by several distinct short ids.
WITH s AS (SELECT DISTINCT regexp_extract(entry_id, '^.*/abs/(.*)$', 1) AS sid FROM feed_entries),
n AS (SELECT regexp_replace(sid, '[^A-Za-z0-9._-]+', '_', 'g') AS safe_name, sid FROM s)
SELECT safe_name, list_sort(list(sid)) AS paper_ids, CAST(count(*) AS INTEGER) AS n FROM n GROUP BY safe_name HAVING count(*) >= 2
