"""Jobs for line-based text feeds: word counts, event-time windows, CSV ingestion and feed monitoring."""
