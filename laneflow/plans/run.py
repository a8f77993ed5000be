"""Run a named query over a folder of tables and save its result.

    python -m laneflow.plans.run speeder_report /data/traffic /data/out/speeders
    python -m laneflow.plans.run --list

The result is written as parquet to a new folder (an existing one is never
overwritten).  Streaming queries replay the tables to the end of input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from laneflow.plans import outputs, queries
from laneflow.streaming import queries as streaming


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query that needs nothing but a folder of tables, by name."""
    found = {}
    for module in (queries, outputs, streaming):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", None) == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "folder")
                    and fn.__code__.co_argcount == 2):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="laneflow.plans.run")
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    known = catalog()
    if args.list or not args.query:
        print("\n".join(known))
        return
    if args.query not in known or not args.folder or not args.output:
        parser.error(f"usage: QUERY FOLDER OUTPUT with QUERY one of {', '.join(known)}")
    from laneflow.session import build_session
    spark = build_session(f"laneflow-{args.query}")
    known[args.query](spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
