"""Brute-force Python reference implementations of the jobs, written from their specifications as test oracles."""
