-- Every harvested entry exactly as stored.
SELECT * FROM feed_entries
