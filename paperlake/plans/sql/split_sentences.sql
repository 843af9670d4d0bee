-- Sentence pieces of each non-blank text with code-point offsets.
WITH p AS (SELECT DISTINCT paper_id, page_no, coalesce(text, '') AS text FROM page_texts),
o AS (SELECT *, coalesce(sum(length(text) + 1) OVER (PARTITION BY paper_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM p),
t AS (SELECT paper_id, string_agg(text, chr(10) ORDER BY page_no) AS raw_text, CAST(count(*) AS INTEGER) AS n_pages,
             list(CAST(start AS INTEGER) ORDER BY page_no) AS page_starts FROM o GROUP BY paper_id), s AS (SELECT paper_id, unnest(regexp_extract_all(raw_text, '[^.!?\n]*[.!?\n]+[ \t]*|[^.!?\n]+')) AS sent,
             unnest(generate_series(1, len(regexp_extract_all(raw_text, '[^.!?\n]*[.!?\n]+[ \t]*|[^.!?\n]+')))) AS k
      FROM t WHERE regexp_matches(raw_text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')),
pc AS (SELECT paper_id, k, unnest(range(0, (length(sent) - 1) // 2000 + 1)) AS j, sent FROM s),
pieces AS (SELECT paper_id, CAST(row_number() OVER (PARTITION BY paper_id ORDER BY k, j) - 1 AS INTEGER) AS sent_no,
                  substr(sent, j * 2000 + 1, 2000) AS text FROM pc),
offs AS (SELECT *, CAST(coalesce(sum(length(text)) OVER (PARTITION BY paper_id ORDER BY sent_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS start_char FROM pieces)
SELECT paper_id, sent_no, start_char, CAST(start_char + length(text) AS INTEGER) AS end_char, text FROM offs
