"""Tests for the corpus operators. All texts, names, addresses and secrets are synthetic."""
