"""Command line: run the full refresh, or any job, against a raw layer.

    python -m pitwall list
    python -m pitwall refresh RAW CURATED_ROOT PRESENTATION_ROOT [--curated-db NAME] [--presentation-db NAME]
    python -m pitwall dashboards PRESENTATION_ROOT OUT
    python -m pitwall run JOB RAW OUT [--param name=value ...]

``run`` writes the job's result as Parquet to OUT (replacing it). Jobs are the
``run_<name>`` functions of the modules in :mod:`pitwall.plans`; parameters
are passed as keyword arguments (integers are converted).
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import pitwall.plans
from pitwall.plans.dashboards import dashboards, stored_marts
from pitwall.plans.pipeline import full_refresh, refresh_from_csv
from pitwall.sources import Layer


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every ``run_<name>`` function of the plan modules, by name."""
    found = {}
    for info in pkgutil.iter_modules(pitwall.plans.__path__):
        module = importlib.import_module(f"pitwall.plans.{info.name}")
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                found.setdefault(attr[len("run_") :], getattr(module, attr))
    return dict(sorted(found.items()))


def _param(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, int(value) if value.lstrip("-").isdigit() else value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitwall", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    refresh = sub.add_parser("refresh", help="load all raw tables and build both marts")
    refresh.add_argument("raw")
    refresh.add_argument("curated_root")
    refresh.add_argument("presentation_root")
    refresh.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="of the raw tables")
    refresh.add_argument("--curated-db", default="curated")
    refresh.add_argument("--presentation-db", default="presentation")
    board = sub.add_parser("dashboards", help="compute all dashboards from the stored marts and write them as Parquet")
    board.add_argument("presentation_root")
    board.add_argument("out")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("raw")
    run.add_argument("out")
    run.add_argument("--param", action="append", default=[], type=_param)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    spark = SparkSession.builder.appName(f"pitwall-{args.command}").getOrCreate()
    if args.command == "refresh":
        refresh = refresh_from_csv if args.format == "csv" else full_refresh
        curated, presentation = Layer(args.curated_db, args.curated_root), Layer(args.presentation_db, args.presentation_root)
        refresh(spark, args.raw, curated, presentation).show(truncate=False)
    elif args.command == "dashboards":
        dashboards(*stored_marts(spark, args.presentation_root)).write.mode("overwrite").parquet(args.out)
    else:
        result = jobs()[args.job](spark, args.raw, **dict(args.param))
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
