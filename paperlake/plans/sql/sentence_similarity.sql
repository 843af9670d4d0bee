-- Cosine of hashed token counts of each sentence piece and the one before it.
-- A token's bucket is its MD5's first 8 hex digits modulo 64, which equals the value of
-- hex digits 7 and 8 modulo 64 because 256 is a multiple of 64.
WITH p AS (SELECT DISTINCT paper_id, page_no, coalesce(text, '') AS text FROM page_texts),
o AS (SELECT *, coalesce(sum(length(text) + 1) OVER (PARTITION BY paper_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM p),
t AS (SELECT paper_id, string_agg(text, chr(10) ORDER BY page_no) AS raw_text, CAST(count(*) AS INTEGER) AS n_pages,
             list(CAST(start AS INTEGER) ORDER BY page_no) AS page_starts FROM o GROUP BY paper_id), s AS (SELECT paper_id, unnest(regexp_extract_all(raw_text, '[^.!?\n]*[.!?\n]+[ \t]*|[^.!?\n]+')) AS sent,
             unnest(generate_series(1, len(regexp_extract_all(raw_text, '[^.!?\n]*[.!?\n]+[ \t]*|[^.!?\n]+')))) AS k
      FROM t WHERE regexp_matches(raw_text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')),
pc AS (SELECT paper_id, k, unnest(range(0, (length(sent) - 1) // 2000 + 1)) AS j, sent FROM s),
pieces AS (SELECT paper_id, CAST(row_number() OVER (PARTITION BY paper_id ORDER BY k, j) - 1 AS INTEGER) AS sent_no,
                  substr(sent, j * 2000 + 1, 2000) AS text FROM pc),
offs AS (SELECT *, CAST(coalesce(sum(length(text)) OVER (PARTITION BY paper_id ORDER BY sent_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS start_char FROM pieces),
tok AS (SELECT paper_id, sent_no, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM offs),
b AS (SELECT paper_id, sent_no, (16 * (instr('0123456789abcdef', substr(md5(term), 7, 1)) - 1)
                                  + instr('0123456789abcdef', substr(md5(term), 8, 1)) - 1) % 64 AS bucket FROM tok),
c AS (SELECT paper_id, sent_no, bucket, count(*)::DOUBLE AS n FROM b GROUP BY ALL),
nrm AS (SELECT paper_id, sent_no, sqrt(sum(n * n)) AS norm FROM c GROUP BY ALL),
d AS (SELECT x.paper_id, x.sent_no, sum(x.n * y.n) AS dot FROM c x JOIN c y ON x.paper_id = y.paper_id AND y.sent_no = x.sent_no - 1 AND x.bucket = y.bucket GROUP BY ALL)
SELECT o.paper_id, o.sent_no,
       CASE WHEN o.sent_no > 0 AND a.norm > 0 AND p.norm > 0 THEN coalesce(d.dot, 0) / (a.norm * p.norm) END AS similarity
FROM offs o LEFT JOIN nrm a ON a.paper_id = o.paper_id AND a.sent_no = o.sent_no
LEFT JOIN nrm p ON p.paper_id = o.paper_id AND p.sent_no = o.sent_no - 1
LEFT JOIN d ON d.paper_id = o.paper_id AND d.sent_no = o.sent_no
