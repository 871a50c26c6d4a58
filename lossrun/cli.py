"""Command-line interface for running a query or job on a directory of input tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lossrun import jobs, plans, streaming
from lossrun.session import build_session
from lossrun.settings import load_settings
from lossrun.sources.store import Store

PREVIEW_ROWS = 20


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query packages' public functions that take ``(spark, data_dir)``, keyed by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming, jobs)
        for module_info in pkgutil.iter_modules(package.__path__)
        if module_info.name != "inputs"
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """List the queries, or run one and show its first rows."""
    queries = available_queries()
    args = _build_parser(list(queries)).parse_args(argv)
    if args.command == "list":
        for name, query in queries.items():
            print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")
        return

    query = queries[args.query]
    spark = build_session(args.master)
    settings = load_settings(spark, args.settings)
    optional_kwargs = {
        "output_dir": args.output_dir,
        "settings": settings,
        "every": args.every,
    }
    query_params = inspect.signature(query).parameters
    result_df = query(
        spark,
        args.data_dir,
        **{k: v for k, v in optional_kwargs.items() if k in query_params},
    )
    if args.output_dir:
        result_df = Store(spark, args.output_dir).write(
            f"results/{args.query}", result_df
        )
    result_df.show(PREVIEW_ROWS)


def _build_parser(query_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lossrun", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the available queries")
    run_parser = subparsers.add_parser("run", help="run one query")
    run_parser.add_argument(
        "query", choices=query_names, metavar="query", help="a name from 'lossrun list'"
    )
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--output-dir", help="where to store the result, reports and models"
    )
    run_parser.add_argument(
        "--settings", help="a YAML or JSON file that overrides default settings"
    )
    run_parser.add_argument(
        "--every", help="keep a streaming job running, with a batch every '1 minute'"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser
