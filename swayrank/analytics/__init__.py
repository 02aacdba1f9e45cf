"""Analyses that explain a ranking: graph structure, audiences and trends between runs."""
