"""Run a ready-made corpus plan on a folder of tables."""

import argparse
from collections.abc import Sequence

from quotelake.llm import plans
from quotelake.session import build_session

PLANS = {
    plan.__name__: plan
    for plan in (
        plans.page_languages,
        plans.quality_scores,
        plans.language_model_scores,
        plans.secret_spans,
        plans.exact_copies,
        plans.near_copies,
        plans.repeated_passages,
        plans.benchmark_leaks,
        plans.source_mix,
        plans.shard_layout,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="quotelake.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {plan.__doc__}" for name, plan in PLANS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("plan", choices=PLANS, metavar="plan")
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args(argv)
    PLANS[arguments.plan](build_session(), arguments.data_dir).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
