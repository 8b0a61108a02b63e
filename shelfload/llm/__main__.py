"""Run a ready-made corpus job over a folder of tables, and store its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from shelfload.llm.queries import JOBS
from shelfload.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m shelfload.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder of the tables that the job reads"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
