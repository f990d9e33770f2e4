"""Command line: ``python -m tillroll JOB DATA_DIR [--output PATH] [--show N]``.

Runs one report or job over a dataset folder.  Reports are written to
``--output`` as Parquet when given, otherwise their first rows are printed.
Under ``spark-submit`` the master and resources come from the submit command.
"""

from __future__ import annotations

import argparse
import inspect

from tillroll.plans import feeds, jobs, queries
from tillroll.session import build_session
from tillroll.streaming import feed


def available_jobs() -> dict:
    found = {}
    for module in (queries, jobs, feeds, feed):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "data_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
