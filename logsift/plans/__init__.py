"""Jobs over the log tables: each takes a session and the tables folder."""
