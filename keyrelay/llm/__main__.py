"""Run one corpus job from the command line."""

import argparse
from collections.abc import Sequence

from keyrelay.llm import queries
from keyrelay.session import build_session

JOBS = (
    queries.deduplicated_lines,
    queries.encoded_texts,
    queries.exact_duplicates,
    queries.license_notices,
    queries.near_duplicates,
    queries.nearest_vectors,
    queries.packed_pieces,
    queries.predicted_languages,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m keyrelay.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--output", required=True, help="folder to write under")
    args = parser.parse_args(argv)

    job, output = args.job, args.output
    job_kwargs = (
        {"output": f"{output}/token_files"} if job is queries.stored_tokens else {}
    )
    result = job(build_session(job.__name__), args.tables, **job_kwargs)
    result.write.parquet(f"{output}/{job.__name__}")


if __name__ == "__main__":
    main()
