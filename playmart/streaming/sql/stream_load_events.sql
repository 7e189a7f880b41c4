-- uses: loaded_events
SELECT * EXCLUDE (delivered_at) FROM loaded_events
