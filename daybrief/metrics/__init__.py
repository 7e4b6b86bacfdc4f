"""Metrics, implemented as DataFrame transformations.

A ``feed`` or ``messages`` argument is a single event log as returned by ``sources.readers``. An ``activity``
argument is the union of both, built by ``operators.activity.union_activity``.

Most functions are lazy. Those that profile key skew or run iteratively trigger Spark jobs when called.
"""
