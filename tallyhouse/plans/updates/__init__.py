"""Queries that merge a follow-up delivery into existing warehouse tables."""
