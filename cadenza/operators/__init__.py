"""Relational, ranking, clustering, factorisation and recommendation operators."""
