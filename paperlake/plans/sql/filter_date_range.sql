-- Without bounds: every entry with a first-version date.
SELECT entry_id, published, updated, harvested_at FROM feed_entries WHERE published IS NOT NULL
