"""Jobs: each takes a session and a source folder of tables and returns a DataFrame."""
