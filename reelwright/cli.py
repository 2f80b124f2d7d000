"""Command-line interface for running a named query."""

import argparse
import inspect
import logging
import pkgutil
from datetime import datetime

from reelwright.operators.models import METRICS
from reelwright.plans.listing import named_queries
from reelwright.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelwright", description="Run one query or job over a folder of tables."
    )
    option_specs = {
        "warehouse_dir": {
            "help": "folder of the tables, models and checkpoints that are kept between runs"
        },
        "model": {
            "help": "the saved model to answer with: current, serving or the job id of a run"
        },
        "country": {"help": "report on just this country"},
        "category": {"help": "report on just this chart category"},
        "title": {"help": "report on just this title"},
        "n_neighbors": {
            "type": int,
            "help": "neighbours per title, counting the title itself",
        },
        "metric": {"choices": list(METRICS)},
        "scheduled_for": {
            "type": datetime.fromisoformat,
            "help": "the run's scheduled time, in UTC",
        },
        "embedder": {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
        "language_model": {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
        "drop_stage": {
            "action": "store_true",
            "help": "start the stage tables empty instead of keeping history",
        },
    }
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in named_queries().items():
        summary = inspect.getdoc(query).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(query)
        )
        subparser.add_argument("tables_dir", help="folder of the input tables")
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; otherwise some rows are shown",
        )
        for parameter in list(inspect.signature(query).parameters)[2:]:
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **option_specs[parameter],
            )
    return parser


def main(argv: list[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelwright").setLevel(logging.INFO)
    query = named_queries()[options.pop("query")]
    output_path = options.pop("output")
    result_df = query(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
