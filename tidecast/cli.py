"""The command line: list the queries, or run one on a folder of input tables."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

from tidecast.queries import (
    canary,
    drift,
    features,
    ingestion,
    lifecycle,
    monitoring,
    serving,
    streams,
    training,
)
from tidecast.session import build_session
from tidecast.settings import SourceSettings

_QUERY_MODULES = (
    ingestion,
    features,
    training,
    serving,
    drift,
    canary,
    monitoring,
    streams,
    lifecycle,
)
_SET_HELP = """change a setting, such as drift.threshold=0.3, training.candidates=seasonal,
    frequency=month or source.uri=sales.csv; lists take commas, spans of time seconds"""


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_query_options(
    query: Callable[..., DataFrame], overrides: Sequence[str]
) -> dict[str, Any]:
    """Build the keyword arguments for ``query`` by applying ``path=value`` overrides to its defaults.

    A dotted path starts with a parameter name or a field of the ``settings`` parameter, followed
    by any nested fields. Raises ``ValueError`` for an unknown path or an invalid value.
    """
    parameters = list(inspect.signature(query).parameters.values())[2:]
    options = {parameter.name: parameter.default for parameter in parameters}
    for override in overrides:
        path, _, raw_value = override.partition("=")
        keys = path.split(".")
        keys = keys if keys[0] in options else ["settings", *keys]
        try:
            current = options[keys[0]]
            if keys[0] == "source":
                current = current or SourceSettings()
            options[keys[0]] = _apply_override(current, keys, raw_value)
        except (AttributeError, KeyError, TypeError) as error:
            raise ValueError(f"{query.__name__} has no setting {path}") from error
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the process arguments."""
    queries = available_queries()
    parser = _build_parser(list(queries))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in queries.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return

    query = queries[args.query]
    cli_options = {"output_dir": args.output_dir, "run_id": args.run_id}
    overrides = [
        f"{name}={value}" for name, value in cli_options.items() if value is not None
    ]
    try:
        options = build_query_options(query, overrides + args.set)
    except ValueError as error:
        parser.error(str(error))
    result_df = query(build_session(args.master), args.data_dir, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=False)


def _apply_override(value: Any, keys: list[str], raw_value: str) -> Any:
    """Return ``value`` with the setting at ``keys[1:]`` replaced; ``keys[0]`` names ``value``."""
    name, *subkeys = keys
    if not subkeys:
        return _parse_setting(raw_value, name, value)
    if isinstance(value, Mapping):
        return {
            **value,
            subkeys[0]: _apply_override(value.get(subkeys[0], ""), subkeys, raw_value),
        }
    return dataclasses.replace(
        value,
        **{subkeys[0]: _apply_override(getattr(value, subkeys[0]), subkeys, raw_value)},
    )


def _parse_setting(raw_value: str, name: str, current: Any) -> Any:
    """Parse ``raw_value`` as the type of ``current``, inferring the type from ``name`` if unset."""
    if isinstance(current, tuple):
        return tuple(filter(None, raw_value.split(",")))
    if isinstance(current, timedelta):
        return timedelta(seconds=float(raw_value))
    if name.endswith("_at"):
        return datetime.fromisoformat(raw_value)
    if isinstance(current, bool) or name.startswith("max_") or name == "series_id":
        return json.loads(raw_value)
    if dataclasses.is_dataclass(current):
        raise TypeError(name)
    return raw_value if current is None else type(current)(raw_value)


def _build_parser(query_names: list[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every query and say what it does")
    run_parser = subparsers.add_parser("run", help="run one query")
    run_parser.add_argument("query", choices=query_names, metavar="QUERY")
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "--output-dir", help="workspace that the job writes to and resumes from"
    )
    run_parser.add_argument(
        "--run-id", help="name of the run; repeating a name continues that run"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help=_SET_HELP
    )
    run_parser.add_argument(
        "--result", help="new folder for the result as Parquet, instead of a preview"
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit provides one"
    )
    return parser
