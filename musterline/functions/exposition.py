"""Render the two gauges in the Prometheus text exposition format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPES = (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"))


@dataclass(frozen=True)
class Gauge:
    name: str
    description: str
    labels: tuple[str, ...]

    @property
    def header(self) -> list[str]:
        return [f"# HELP {self.name} {self.description}", f"# TYPE {self.name} gauge"]

    def series(self) -> Column:
        """Render `name{label="value",...}`, reading each label from the column of the same name."""
        pairs = [
            F.concat(F.lit(f'{name}="'), _escape_label_value(name), F.lit('"'))
            for name in self.labels
        ]
        return F.concat(F.lit(f"{self.name}{{"), F.concat_ws(",", *pairs), F.lit("}"))


# Existing dashboards depend on these metric names, help texts and label order.
OUTFIT_GAUGE = Gauge(
    "outfit_members_online",
    "Number of members currently online from an outfit.",
    ("alias", "name", "faction", "server"),
)
POPULATION_GAUGE = Gauge(
    "online_players", "Number of players online.", ("faction", "server")
)


def label(value: Column | str) -> Column:
    """Replace null with an empty string, since label values cannot be null."""
    return F.coalesce(value, F.lit(""))


def sample_line(ts: Column) -> Column:
    """Render a sample line from the `series` and `online` columns and `ts` in epoch milliseconds."""
    return F.concat_ws(" ", "series", "online", F.unix_millis(ts))


def _escape_label_value(name: str) -> Column:
    value = label(name)
    for char, escaped in _ESCAPES:
        value = F.replace(value, F.lit(char), F.lit(escaped))
    return value
