"""Jobs for device readings: validation, reports, running aggregates, enrichment and export."""
