-- Page, character and byte counts of each assembled text.
WITH p AS (SELECT DISTINCT paper_id, page_no, coalesce(text, '') AS text FROM page_texts),
o AS (SELECT *, coalesce(sum(length(text) + 1) OVER (PARTITION BY paper_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM p),
t AS (SELECT paper_id, string_agg(text, chr(10) ORDER BY page_no) AS raw_text, CAST(count(*) AS INTEGER) AS n_pages,
             list(CAST(start AS INTEGER) ORDER BY page_no) AS page_starts FROM o GROUP BY paper_id)
SELECT t.paper_id, t.n_pages,
       CAST((SELECT count(*) FROM p WHERE p.paper_id = t.paper_id AND p.text = '') AS INTEGER) AS n_empty_pages,
       CAST(length(raw_text) AS BIGINT) AS n_chars, CAST(strlen(raw_text) AS BIGINT) AS n_bytes,
       (SELECT max(page_no) FROM p WHERE p.paper_id = t.paper_id) AS max_page_no
FROM t
