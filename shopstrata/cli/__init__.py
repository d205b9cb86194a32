"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import logging
from collections.abc import Sequence

from shopstrata.cli.arguments import build_parser
from shopstrata.cli.invocation import Invocation
from shopstrata.plans.runs import ReportsCancelled
from shopstrata.session import build_session
from shopstrata.sinks.files import Folder


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shopstrata").setLevel(logging.INFO)
    try:
        options.command(Invocation(options, Folder(build_session(), options.warehouse)))
    except ReportsCancelled as exc:
        raise SystemExit(str(exc)) from exc
