SELECT * FROM ({user_events}) user_events
