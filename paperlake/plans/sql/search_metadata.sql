-- Entries listed in cs.CL, cross-lists included.
SELECT entry_id, primary_category, categories, harvested_at FROM feed_entries
WHERE list_has_any(categories, ['cs.CL'])
