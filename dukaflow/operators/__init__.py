"""Reusable DataFrame steps: stock ledger, latest row per key, lookups, frequencies, audit trail, sections."""
