-- One-row counts of an acquisition run.
WITH e AS (SELECT *, regexp_extract(entry_id, '^.*/abs/(.*)$', 1) AS sid FROM feed_entries),
i AS (SELECT *, regexp_replace(sid, 'v[0-9]+$', '') AS base_id,
             CASE WHEN regexp_matches(sid, 'v[0-9]+$') THEN CAST(regexp_extract(sid, 'v([0-9]+)$', 1) AS INTEGER) END AS version FROM e),
jobs AS (SELECT sid AS paper_id, pdf_url FROM i QUALIFY row_number() OVER (PARTITION BY base_id ORDER BY version DESC NULLS LAST, updated DESC, harvested_at DESC) = 1),
ans AS (SELECT DISTINCT ON (url, attempt) url, attempt, status, error, content, content_length FROM url_responses),
last AS (SELECT url, max(attempt) AS n FROM ans GROUP BY url),
req AS (SELECT j.paper_id, j.pdf_url, k.k, a.status, a.error, a.content_length, l.n AS n_answers,
               a.status = 200 AND a.content IS NOT NULL AND (a.content_length IS NULL OR octet_length(a.content) = a.content_length) AS ok,
               a.content
        FROM jobs j CROSS JOIN (SELECT unnest([1, 2, 3]) AS k) k
        LEFT JOIN last l ON l.url = j.pdf_url
        LEFT JOIN ans a ON a.url = j.pdf_url AND a.attempt = least(k.k, l.n)
        WHERE j.pdf_url IS NOT NULL),
first_ok AS (SELECT paper_id, min(k) AS k FROM req WHERE ok GROUP BY paper_id),
outcome AS (SELECT j.paper_id,
                   CAST(CASE WHEN j.pdf_url IS NULL THEN 0 ELSE coalesce(f.k, 3) END AS INTEGER) AS attempts,
                   f.k IS NOT NULL AS ok,
                   (SELECT r.content FROM req r WHERE r.paper_id = j.paper_id AND r.k = f.k) AS content,
                   (SELECT r.status FROM req r WHERE r.paper_id = j.paper_id AND r.k = coalesce(f.k, 3)) AS last_status,
                   (SELECT CASE WHEN r.n_answers IS NULL THEN 'connection refused'
                                WHEN r.error IS NOT NULL THEN r.error
                                WHEN r.status = 200 AND r.content IS NOT NULL
                                  THEN 'incomplete transfer: ' || octet_length(r.content) || ' of ' || r.content_length || ' bytes'
                                WHEN r.status = 200 THEN 'empty response body'
                                WHEN r.status IS NULL THEN 'no response'
                                ELSE 'HTTP ' || r.status END
                    FROM req r WHERE r.paper_id = j.paper_id AND r.k = 3) AS last_error,
                   j.pdf_url
            FROM jobs j LEFT JOIN first_ok f USING (paper_id)),
hits AS (SELECT DISTINCT paper_id FROM page_texts), a AS (SELECT o.*, h.paper_id IS NOT NULL AS hit FROM outcome o LEFT JOIN hits h USING (paper_id))
SELECT count(*) AS n_jobs, count(*) FILTER (WHERE hit) AS n_cache_hits, count(*) FILTER (WHERE NOT hit AND ok) AS n_fetched,
       count(*) FILTER (WHERE NOT hit AND NOT ok) AS n_failed, CAST(coalesce(sum(attempts) FILTER (WHERE NOT hit), 0) AS BIGINT) AS n_requests FROM a
