"""CLI entry point: ``python -m parcelstar.llm <job> --tables <folder> --output <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from parcelstar.llm import queries
from parcelstar.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job and write its output."""
    parser = argparse.ArgumentParser(
        "parcelstar.llm", description="Prepare a text corpus."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--tables", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    job = JOBS[args.job]
    if job is queries.training_order:
        job(spark, args.tables, args.output)
    else:
        job(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
