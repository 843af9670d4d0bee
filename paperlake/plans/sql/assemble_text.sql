-- Pages in order joined by newlines, with code-point page offsets.
WITH p AS (SELECT DISTINCT paper_id, page_no, coalesce(text, '') AS text FROM page_texts),
o AS (SELECT *, coalesce(sum(length(text) + 1) OVER (PARTITION BY paper_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM p),
t AS (SELECT paper_id, string_agg(text, chr(10) ORDER BY page_no) AS raw_text, CAST(count(*) AS INTEGER) AS n_pages,
             list(CAST(start AS INTEGER) ORDER BY page_no) AS page_starts FROM o GROUP BY paper_id)
SELECT paper_id, raw_text, n_pages, page_starts FROM t
