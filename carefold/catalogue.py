"""Registry of queries and jobs: public functions whose first parameters are `spark, source`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from carefold.integrity import checks
from carefold.jobs import (
    alerts,
    bootstrap,
    deletes,
    exports,
    increments,
    inserts,
    lots,
    staged,
    transactions,
)
from carefold.jobs import patients as patient_jobs
from carefold.learning import linkage, predictions
from carefold.plans import (
    adhoc,
    agenda,
    care_teams,
    directory,
    documents,
    lab_results,
    messaging,
    networks,
    patients,
    sketches,
    views,
)
from carefold.streaming import ingestion, summaries

_MODULES = (
    *(
        views,
        adhoc,
        directory,
        patients,
        care_teams,
        agenda,
        documents,
        lab_results,
        messaging,
    ),
    *(
        networks,
        sketches,
        checks,
        bootstrap,
        inserts,
        alerts,
        transactions,
        deletes,
        exports,
    ),
    *(
        lots,
        increments,
        staged,
        patient_jobs,
        ingestion,
        summaries,
        predictions,
        linkage,
    ),
)


def _requires_only_spark_and_source(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "source"]


def get_runnable_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries and jobs that require only `spark` and `source`, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _requires_only_spark_and_source(function)
    }
