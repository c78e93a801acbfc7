"""Data sources: tables, text and CSV directories, sockets, message queues, databases and replays."""
