"""Reusable DataFrame operators: dense keys, top-n by name, member filters, quantiles."""
