"""Fault injection for sinks and databases."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tracklight.sources.database import Database
from tracklight.sources.sinks import Sink, WriteId


def _write_with_faults(
    faults: Iterator[str], write: Callable[[DataFrame], None], rows: DataFrame
) -> None:
    """Write ``rows`` using the next state in ``faults``.

    'up' succeeds, 'down' fails without writing, 'torn' fails after writing one row, and 'doubled' writes every row
    twice to simulate a task retry.
    """
    state = next(faults, "up")
    if state != "down":
        write({"torn": rows.limit(1), "doubled": rows.union(rows)}.get(state, rows))
    if state in ("down", "torn"):
        raise ConnectionError(f"made-up failure: the sink is {state}")


class FlakySink:
    """A sink wrapper that injects the faults listed in ``script`` into successive writes."""

    def __init__(self, sink: Sink, script: Iterable[str] = ()) -> None:
        self._sink = sink
        self._script = iter(script)
        self.completed: list[int] = []

    def write(self, rows: DataFrame, write_id: WriteId) -> None:
        _write_with_faults(
            self._script, lambda df: self._sink.write(df, write_id), rows
        )
        self.completed.append(write_id.number)


@dataclass(frozen=True)
class FlakyDatabase(Database):
    """A database that injects the faults listed in ``script`` into successive appends."""

    script: Iterator[str] = field(default_factory=lambda: iter(()))

    @classmethod
    def like(cls, database: Database, script: Iterable[str]) -> FlakyDatabase:
        return cls(database.url, database.options, iter(script))

    def append(self, rows: DataFrame, table: str) -> None:
        _write_with_faults(
            self.script, lambda df: Database.append(self, df, table), rows
        )
