"""Every store job by name, each a function of ``(spark, tables_folder)``.

A job is a public function of the plan and streaming modules that takes a
session and a table folder, needs nothing else, and returns a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from scrubline.plans import customers, inventory, learning, load_profile, loads, order_items, orders, people, pipeline, products, profiling, reviews, submissions
from scrubline.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]


def _jobs_of(module: ModuleType) -> dict[str, Job]:
    found = {}
    for name, function in vars(module).items():
        if not inspect.isfunction(function) or function.__module__ != module.__name__ or name.startswith("_"):
            continue
        needed = [n for n, p in inspect.signature(function).parameters.items() if p.default is p.empty]
        if needed == ["spark", "base_dir"] and function.__annotations__.get("return") == "DataFrame":
            found[name] = function
    return found


JOBS: dict[str, Job] = {
    name: job
    for module in (customers, inventory, orders, order_items, products, profiling, learning, pipeline, reviews, loads, submissions, people, load_profile, streams)
    for name, job in _jobs_of(module).items()
}
