"""Reusable DataFrame-to-DataFrame operators that are independent of roofs, carriers and file layouts."""
