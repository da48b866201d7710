"""Confirmed payment totals per merchant and event-time window, for Spark batch and streaming."""

from paytally.operators.audit import event_audit
from paytally.operators.totals import accepted_totals, confirmed_totals
from paytally.policy import WindowPolicy

__all__ = ["WindowPolicy", "accepted_totals", "confirmed_totals", "event_audit"]
