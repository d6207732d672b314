"""Lookup of the dataset-level query functions by name, for the tests."""

from __future__ import annotations

from linewise.plans import bank, crime, emergency, flights, ingestion, jobs, learning, movies
from linewise.plans import quality, upserts
from linewise.streaming import jobs as streams

MODULES = (ingestion, bank, crime, emergency, flights, movies, quality, jobs, upserts, learning,
           streams)


def query(name: str):
    """The ``<name>_at(spark, folder)`` function of whichever module defines it."""
    for module in MODULES:
        fn = getattr(module, f"{name}_at", None)
        if fn is not None:
            return fn
    raise KeyError(name)
