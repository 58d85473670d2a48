"""Jobs over a folder of stored tables; each takes a session and the folder path."""
