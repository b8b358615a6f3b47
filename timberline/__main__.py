"""Run one job from the command line (for ``spark-submit`` or local use).

    python -m timberline list
    python -m timberline kpi_summary /data/landing --show 20
    python -m timberline refresh_layers /data/landing
    python -m timberline top_customers /data/landing --out /shared/reports/top_customers

Jobs are the public functions of ``timberline.plans`` taking ``(spark, root)``.
With ``--out`` the result is written as parquet (never over an existing path);
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from timberline.plans import analyses, changes, dashboard, forecast, history, layers, pipeline, planning, pricing
from timberline.session import create_session

_MODULES = (analyses, changes, dashboard, forecast, history, layers, pipeline, planning, pricing)


def jobs() -> dict[str, object]:
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            runnable = [p.name for p in params[:2]] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            )
            if runnable and sig.return_annotation in ("DataFrame", "'DataFrame'"):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m timberline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding the landing sets")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="reporting date for relative windows")
    parser.add_argument("--out", help="write the result as parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.job == "list":
        for name, fn in registry.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; try 'list'")
    fn = registry[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    spark = create_session(app_name=f"timberline-{args.job}", master=args.master)
    result = fn(spark, args.root, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
