"""Registry of CLI commands. Each command returns an exit code, or None on success."""

from clickrank.commands import models, reports, serving, streams, warehouse
from clickrank.commands.deployment import Command

COMMANDS: dict[str, Command] = {
    name.replace("_", "-"): value
    for module in (serving, streams, warehouse, models, reports)
    for name, value in vars(module).items()
    if isinstance(value, Command)
}
