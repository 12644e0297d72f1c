"""Spark analysis of drug-safety reports and health-survey cohorts.

``jobs`` provides the entry points, and ``study`` runs the main ones as resumable stages.
Both are built from ``plans`` (the study's steps as DataFrame transformations), ``models``
and ``streaming``, which depend on the generic ``operators``, the column ``functions`` and
the readers and writers in ``sources``.
"""

__version__ = "0.1.0"
