"""End-to-end jobs over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

A plan configures library jobs with specific topics, schemas and dates. It writes to its own scratch
warehouse, never to the input directory, and reads the output back as its result. Constants ending in
``_SQL`` define a plan's expected result in DuckDB SQL, and the tests compare the two.
"""

import inspect
import pkgutil
from importlib import import_module


def get_plan_summaries() -> dict[str, str]:
    """Map each plan's ``module.function`` name to the first line of its docstring."""
    summaries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if "data_dir" in inspect.signature(function).parameters:
                summaries[f"{module_info.name}.{name}"] = inspect.getdoc(
                    function
                ).partition("\n")[0]
    return summaries
