"""Output tables that stay consistent when a write is interrupted or retried."""
