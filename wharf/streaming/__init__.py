"""Structured Streaming jobs for the audit events and the purchase-order feed."""
