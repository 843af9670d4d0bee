-- One chunk per page of each non-blank paper.
WITH p AS (SELECT DISTINCT paper_id, page_no, coalesce(text, '') AS text FROM page_texts),
o AS (SELECT *, coalesce(sum(length(text) + 1) OVER (PARTITION BY paper_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM p),
t AS (SELECT paper_id, string_agg(text, chr(10) ORDER BY page_no) AS raw_text, CAST(count(*) AS INTEGER) AS n_pages,
             list(CAST(start AS INTEGER) ORDER BY page_no) AS page_starts FROM o GROUP BY paper_id), ok AS (SELECT paper_id FROM t WHERE regexp_matches(raw_text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')),
n AS (SELECT p.*, CAST(row_number() OVER (PARTITION BY paper_id ORDER BY page_no) - 1 AS INTEGER) AS chunk_index FROM p WHERE paper_id IN (SELECT paper_id FROM ok))
SELECT paper_id, paper_id || '::chunk_' || lpad(CAST(chunk_index AS VARCHAR), CAST(greatest(4, length(CAST(chunk_index AS VARCHAR))) AS INTEGER), '0') AS chunk_id,
       chunk_index, 'Chunk ' || chunk_index AS section_title, text, page_no AS start_page, page_no AS end_page FROM n
