"""CLI that runs one corpus job on a directory of tables and writes the result."""

import argparse
from collections.abc import Sequence

from shelfline.llm import queries
from shelfline.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.document_languages,
        queries.texts_without_boilerplate,
        queries.near_duplicate_groups,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.license_findings,
        queries.source_mix,
        queries.token_digests,
        queries.document_shards,
        queries.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shelfline.llm",
        epilog="\n".join(
            f"{name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and the like"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
