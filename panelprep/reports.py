"""Registry of reports by name: jobs that require only ``spark`` and ``source`` and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelprep.plans import (
    audits,
    countries,
    etl,
    exploration,
    exports,
    extract,
    features,
    further_indicators,
    imputation,
    indicator_files,
    indicators,
    model_input,
    models,
    outlier_studies,
    profiles,
    projects,
    regression_studies,
    rehearsals,
)
from panelprep.streaming import replay

MODULES = (
    features,
    projects,
    countries,
    indicators,
    imputation,
    indicator_files,
    further_indicators,
    profiles,
    audits,
    outlier_studies,
    regression_studies,
    model_input,
    models,
    exploration,
    extract,
    etl,
    exports,
    rehearsals,
    replay,
)


def _is_report(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
    if not name.startswith("_") and _is_report(member)
}
