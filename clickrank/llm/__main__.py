"""CLI entry point: ``python -m clickrank.llm PLAN --data FOLDER [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from clickrank.llm import plans
from clickrank.session import build_session

PLANS = (
    plans.page_articles,
    plans.quality_verdicts,
    plans.texts_without_boilerplate,
    plans.duplicate_classes,
    plans.repeated_bytes,
    plans.benchmark_leaks,
    plans.personal_data_spans,
    plans.document_licences,
    plans.formatted_conversations,
    plans.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan and write its result to a new directory, or show its first rows."""
    parser = argparse.ArgumentParser(prog="clickrank.llm", description=plans.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=plan.__doc__, description=plan.__doc__
        )
        subparser.add_argument("--data", required=True, help="folder of tables")
        subparser.add_argument("--output", help="new folder for the result")
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    result = args.plan(build_session(f"clickrank {args.plan.__name__}"), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
