"""Built-in queries. Each takes a SparkSession and the raw data directory, and returns a DataFrame.

Queries that write output also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Their results are always read back from the saved output.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.queries import (
    causes,
    cleaning,
    detection,
    diagnostics,
    jobs,
    kpis,
    live,
    reports,
    steps,
)

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            jobs,
            cleaning,
            kpis,
            detection,
            causes,
            diagnostics,
            reports,
            live,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
