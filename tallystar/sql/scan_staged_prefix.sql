-- Every staged row, as stored.
SELECT * FROM staged_user_events
