"""Audits of load completeness and reward pool payouts."""
