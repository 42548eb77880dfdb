"""Analyses across symbols: breadth, direction, rankings and watchlists."""
