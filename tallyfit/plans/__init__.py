"""Jobs over the artist, review, insurance and vector tables.

A job takes a SparkSession and the input data directory, and returns its result as a DataFrame.
Jobs that also write files take an ``output`` directory, which defaults to a new one under the shared directory.
Any further arguments are optional, such as a top-k limit.
Each module's companion ``<module>_sql`` defines its expected results in DuckDB SQL for the tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

MODULES = (
    "raw_files",
    "artist_loads",
    "artist_reports",
    "tag_reports",
    "review_terms",
    "review_insights",
    "review_models",
    "charges_data",
    "charges",
    "charges_checks",
    "vector_models",
    "streams",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. A job is any public function defined in one of ``MODULES``."""
    modules = [import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
