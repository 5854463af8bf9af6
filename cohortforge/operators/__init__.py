"""Reusable DataFrame operators: period grids, carried-forward status, top-1 per key, size checks."""
