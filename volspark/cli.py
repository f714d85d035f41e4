"""Command-line interface: ``python -m volspark JOB DATA_DIR``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from importlib import import_module
from types import ModuleType
from typing import Any

from volspark import plans
from volspark.plans import quick
from volspark.runtime import build_session

# Parsers for job option values, keyed by type annotation.
_OPTION_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
}
_NON_JOB_MODULES = ("inputs", "quick", "sql")


def jobs() -> dict[str, Callable]:
    """Return all jobs in the ``plans`` package, keyed by name."""
    names = [module_info.name for module_info in pkgutil.iter_modules(plans.__path__)]
    modules = [
        import_module(f"{plans.__name__}.{name}")
        for name in names
        if name not in _NON_JOB_MODULES
    ]
    return {
        name: job
        for module in modules
        for name, job in discover_module_jobs(module).items()
    }


def discover_quick_jobs() -> dict[str, Callable]:
    """Return the available quick variants of training jobs, keyed by the full job's name."""
    return discover_module_jobs(quick)


def discover_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the module's public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build one subcommand per job, with options for scalar job and estimator parameters."""
    parser = argparse.ArgumentParser(
        prog="volspark", description="Volatility analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    quick_jobs = {f"quick_{name}": job for name, job in discover_quick_jobs().items()}
    for name, job in (offered or jobs() | quick_jobs).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result", help="write the result here as Parquet, not to the screen"
        )
        for param in _settings(job):
            _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run a job from ``offered`` (default: the ``plans`` jobs) and show or write its result."""
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    params = _settings(args.job)
    job_kwargs = {
        param.name: _resolve_option(args, param.name, param.default) for param in params
    }
    result_df = args.job(build_session(), args.data_dir, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def _settings(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    option = "--" + name.replace("_", "-")
    if is_dataclass(default):
        for field in fields(default):
            _add_option(
                parser, f"{name}_{field.name}", field.type, getattr(default, field.name)
            )
    elif kind is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    elif kind in _OPTION_PARSERS:
        parser.add_argument(
            option, type=_OPTION_PARSERS[kind], default=default, help=f"({default})"
        )


def _resolve_option(args: argparse.Namespace, name: str, default: Any) -> Any:
    if not is_dataclass(default):
        return getattr(args, name, default)
    overrides = {
        field: _resolve_option(args, f"{name}_{field}", value)
        for field, value in vars(default).items()
    }
    return replace(default, **overrides)
