"""Recommenders: popularity, also-read, collaborative filtering and matrix factorisation."""
