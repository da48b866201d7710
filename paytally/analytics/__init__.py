"""Read-only reports on duplicates, lateness, watermarks, totals and sink writes."""
