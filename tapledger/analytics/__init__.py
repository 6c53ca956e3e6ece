"""Analyses of cleaned taps: revenue, cards, fleet, ridership, places and travel."""
