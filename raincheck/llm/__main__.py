"""Run one corpus query over a folder of Parquet tables, and show or save its result."""

import sys
from argparse import ArgumentParser

from raincheck.errors import RaincheckError
from raincheck.llm import queries
from raincheck.session import build_session

_QUERIES = {
    "urls": queries.url_verdicts,
    "quality": queries.quality_scores,
    "lines": queries.line_removals,
    "substrings": queries.substring_removals,
    "near-duplicates": queries.simhash_groups,
    "leaks": queries.benchmark_leaks,
    "language-model": queries.language_model_scores,
    "byte-bpe": queries.byte_bpe_round_trip,
    "token-files": queries.token_file_round_trip,
}
_QUERIES_WITH_FILES = ("language-model", "token-files")


def main() -> None:
    parser = ArgumentParser(prog="python -m raincheck.llm", description=__doc__)
    parser.add_argument("query", choices=_QUERIES)
    parser.add_argument("data", help="folder of documents.parquet and the other tables")
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as Parquet"
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help=f"keep the files of {' or '.join(_QUERIES_WITH_FILES)} there",
    )
    args = parser.parse_args()
    if args.output and args.query not in _QUERIES_WITH_FILES:
        parser.error(f"{args.query} writes no files of its own; use --save")
    try:
        result = _QUERIES[args.query](
            build_session(),
            args.data,
            **({"output": args.output} if args.output else {}),
        )
    except RaincheckError as error:
        sys.exit(f"error: {error}")
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
