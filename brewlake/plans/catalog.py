"""Every job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brewlake.plans import (
    completion, fates, history, history_store, impute, ingest, latest, ledger, map_store, matching, mirror, pages, places,
    positions, profiles, repair, retention, rules, runs, standardise, streams, trends, versions,
)
from brewlake.sources import api

Job = Callable[[SparkSession, str], DataFrame]

MODULES = [latest, ingest, history, history_store, pages, profiles, repair, runs, streams, trends, matching, impute,
           places, standardise, mirror, ledger, retention, rules, map_store, api,
           fates, completion, versions, positions]


def jobs() -> dict[str, Job]:
    """Public functions of ``(spark, folder)`` in the job modules, by name.

    A job is a function defined in its module whose parameters are exactly
    ``spark`` and ``folder``.
    """
    import inspect

    found: dict[str, Job] = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[name] = fn
    return found
