"""Job definitions, with one package per domain.

In each package, the modules hold DataFrame transformations, ``queries`` runs them on a directory
of tables, and ``sql`` provides equivalent plain SQL as a reference for the tests.
"""
