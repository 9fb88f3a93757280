"""Run one job from the command line.

    python -m tidemark <job> <input folder> [<output folder>] [--as-of YYYY-MM-DD]
        [--unit UNIT --region REGION_1] [--viewer EMAIL]

With an output folder the result is written there as Parquet (replacing what
is there); without one, the first rows are printed.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from datetime import date

from tidemark import jobs
from tidemark.config import DEFAULT, Scope
from tidemark.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("base_dir")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--as-of", type=date.fromisoformat, default=DEFAULT.as_of)
    parser.add_argument("--unit", default=DEFAULT.scope.unit)
    parser.add_argument("--region", default=DEFAULT.scope.region_1)
    parser.add_argument("--viewer", default=DEFAULT.viewer)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    settings = dataclasses.replace(DEFAULT, as_of=args.as_of, scope=Scope(args.unit, args.region),
                                   viewer=args.viewer)
    spark = build_session(args.master, app_name=f"tidemark-{args.job}")
    result = getattr(jobs, args.job)(spark, args.base_dir, settings)
    if args.out_dir:
        result.write.mode("overwrite").parquet(args.out_dir)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
