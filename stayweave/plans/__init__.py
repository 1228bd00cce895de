"""Batch jobs and reports, with one package per subject area.

In each package, ``queries`` contains the predefined queries and ``steps`` the individual job stages,
all as functions of ``(spark, source_dir)``. The other modules contain the underlying
transformations, and each ``.sql`` file defines the expected result of the query with the same name.
"""
