"""Approximate queries using bounded-size sketches."""
