"""Pairs each job with the reference SQL kept beside its analysis."""

from __future__ import annotations

import importlib
import inspect

from starlens import jobs

SQL_MODULES = [
    "starlens.plans.profile",
    "starlens.plans.magnitude",
    "starlens.plans.ranking",
    "starlens.plans.trends",
    "starlens.plans.performance",
    "starlens.plans.segments",
    "starlens.plans.shares",
    "starlens.plans.reports",
    "starlens.plans.integrity",
    "starlens.plans.anomalies",
    "starlens.plans.baskets",
    "starlens.plans.causes",
    "starlens.plans.cohorts",
    "starlens.plans.costing",
    "starlens.plans.cube",
    "starlens.plans.daily",
    "starlens.sources.history",
    "starlens.sources.merge",
    "starlens.sources.warehouse",
    "starlens.streaming.sales_feed",
]


def job_names() -> list[str]:
    return [
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    ]


def reference_sql() -> dict[str, str]:
    out = {}
    for module_name in SQL_MODULES:
        module = importlib.import_module(module_name)
        for name in job_names():
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None:
                out[name] = sql
    return out
