"""Command-line interface that runs a plan by name and exposes its parameters as options."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from spokewise import plans, streaming
from spokewise.plans.report_run import rebuild_report
from spokewise.session import build_session

Plan = Callable[..., DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return all plans in the ``plans`` and ``streaming`` packages, keyed by name."""
    plans_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            plans_by_name |= get_module_plans(importlib.import_module(module_info.name))
    return plans_by_name


def get_module_plans(module: ModuleType) -> dict[str, Plan]:
    """Return the public functions defined in the module that take (spark, data_dir)."""
    functions = inspect.getmembers(module, inspect.isfunction)
    local_funcs = {
        name: func for name, func in functions if func.__module__ == module.__name__
    }
    return {
        name: func
        for name, func in local_funcs.items()
        if name[0] != "_" and _is_plan(func)
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Plan] | None = None
) -> None:
    """Run the plan named on the command line, and show or save its result."""
    offered = offered or get_all_plans() | {rebuild_report.__name__: rebuild_report}
    args = vars(_build_parser(offered).parse_args(argv))
    plan = args.pop("plan")
    output_path = args.pop("save")
    n_rows = args.pop("rows")
    result_df = plan(build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=40)


def _is_plan(func: Callable) -> bool:
    return list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]


def _build_parser(offered: Mapping[str, Plan]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokewise", description="Run an analysis or job."
    )
    subparsers = parser.add_subparsers(metavar="PLAN", required=True)
    for name, plan in offered.items():
        description = inspect.getdoc(plan)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(plan=plan)
        _, data_dir_param, *option_params = inspect.signature(plan).parameters.values()
        subparser.add_argument(
            data_dir_param.name, help="the folder that holds the inputs"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show if not saving"
        )
        for param in option_params:
            _add_option(subparser, param.name, param.default)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add an option for a plan parameter whose default is a bool, number, string, tuple or None."""
    flag = "--" + name.replace("_", "-")
    help_text = f"default: {default}"
    if isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", type=type(default[0]), default=default, help=help_text
        )
    elif isinstance(default, int | float | str):
        parser.add_argument(flag, type=type(default), default=default, help=help_text)
    elif default is None:
        parser.add_argument(flag)
