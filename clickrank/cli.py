"""Command-line interface: ``python -m clickrank COMMAND [settings]``."""

import argparse
import logging
import os
from collections.abc import Sequence
from dataclasses import Field, fields

from clickrank.commands import COMMANDS
from clickrank.commands.deployment import Deployment
from clickrank.errors import BadInputError
from clickrank.settings import SettingError, Settings, to_cli_flag

log = logging.getLogger("clickrank")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for invalid data, 2 for invalid settings."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    job = args.pop("command")
    try:
        return COMMANDS[job].run(Deployment(Settings.read(args, os.environ), job)) or 0
    except BadInputError as error:
        log.error("%s", error)
        return 1
    except SettingError as error:
        log.error("%s", error)
        return 2


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each setting the job reads."""
    parser = argparse.ArgumentParser(
        prog="clickrank", description="Rank products by popularity."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    setting_fields = {setting.name: setting for setting in fields(Settings)}
    for name, (run, setting_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        for setting in setting_names:
            _add_setting_argument(subparser, setting_fields[setting])
    return parser


def _add_setting_argument(parser: argparse.ArgumentParser, setting: Field) -> None:
    help_text = f"{setting.metadata['meaning']} [${setting.metadata['variable']}]"
    if setting.type is bool:
        parser.add_argument(
            to_cli_flag(setting.name),
            action="store_const",
            const="true",
            help=help_text,
        )
    else:
        default_text = (
            "" if setting.default is None else f" (default: {setting.default})"
        )
        parser.add_argument(
            to_cli_flag(setting.name), metavar="VALUE", help=help_text + default_text
        )
