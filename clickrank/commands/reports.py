"""Commands that list and run the built-in plans."""

import importlib
import inspect
import textwrap
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickrank import plans
from clickrank.commands.deployment import Deployment, command
from clickrank.plans.sandbox import drop_warehouses
from clickrank.settings import SettingError

# Maps each optional plan parameter to the setting that supplies its value.
_PLAN_SETTINGS = {
    "as_of": "run_time",
    "held_out_from": "run_time",
    "restart_at": "run_time",
    "day": "day",
    "min_baskets": "min_baskets",
}


@command("plan", "data", "output", *_PLAN_SETTINGS.values())
def run_plan(at: Deployment) -> None:
    """Run a plan on exported tables and write the result to a new directory, or print it."""
    plan = get_available_plans().get(at.settings.required("plan"))
    if plan is None:
        raise SettingError(
            f"there is no plan {at.settings.plan}; list-plans names them all"
        )
    plan_kwargs = {
        parameter: value
        for parameter, setting in _PLAN_SETTINGS.items()
        if parameter in inspect.signature(plan).parameters
        and (value := getattr(at.settings, setting)) is not None
    }
    data_dir = at.settings.required("data")
    try:
        at.emit(plan(at.spark, data_dir, **plan_kwargs))
    finally:
        drop_warehouses(at.spark)


@command()
def list_plans(at: Deployment) -> None:
    """Print the name and description of each plan."""
    for name, plan in get_available_plans().items():
        print(name, textwrap.indent(inspect.getdoc(plan), "    "), sep="\n", end="\n\n")


def get_available_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public plan functions in :mod:`clickrank.plans`, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{area}") for area in plans.AREAS
    ]
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
