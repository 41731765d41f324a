"""Run a corpus job on a folder of corpus tables: `python -m hallwatch.llm JOB --data FOLDER --output FOLDER`."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc

from pyspark.sql import SparkSession

from hallwatch.llm import jobs
from hallwatch.session import build_session

_JOBS = (
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.license_scan,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.source_mix,
    jobs.piece_ids,
    jobs.stored_tokens,
    jobs.archived_pages,
    jobs.similar_vectors,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="hallwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=getdoc(job), description=getdoc(job)
        )
        subparser.add_argument("--data", required=True, help="folder of corpus tables")
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
