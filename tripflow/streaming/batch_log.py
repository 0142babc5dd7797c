"""The log of a bronze table: which batches count, what became of landing files, and columns added since.

A batch counts from the moment the log names it until a later entry replaces it. One entry does both, in one
file, so readers see the rows before a correction or the rows after it. Entries are only ever added.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripflow.tables import read_if_there

# Hidden from listings of the table's folder.
BATCH_LOG = "_batches"
ENTRY = "batch string, replaces array<string>, files map<string,string>, columns array<string>, held map<string,string>"

DAMAGED, WITHDRAWN, HELD, RELEASED = "damaged", "withdrawn", "held", "released"


@dataclass
class LogState:
    batches: set[int] = field(default_factory=set)  # those that count
    replaced: set[int] = field(default_factory=set)
    files: dict[str, str] = field(default_factory=dict)  # base name -> DAMAGED, WITHDRAWN, HELD or RELEASED, where noted
    columns: list[str] = field(default_factory=list)  # "name type" of each column added to the table
    held: dict[str, int] = field(default_factory=dict)  # base name of each held file -> the batch of its rows

    @property
    def published(self) -> set[int]:
        """The batches that silver and gold show: all but those of held files."""
        return self.batches - set(self.held.values())

    def files_that_are(self, status: str) -> list[str]:
        return sorted(name for name, now in self.files.items() if now == status)


def add_entry(spark: SparkSession, location: str, batch: int | None = None, replaces=(), files=None, columns=(), held=None) -> None:
    """Record in one step a batch, the batches it replaces, files whose status changed, added columns and held files' batches."""
    entry = (None if batch is None else str(batch), [str(b) for b in replaces], files or {}, list(columns), {name: str(b) for name, b in (held or {}).items()})
    record = spark.createDataFrame([entry], ENTRY).withColumn("logged_at", F.current_timestamp())
    record.coalesce(1).write.mode("append").parquet(f"{location.rstrip('/')}/{BATCH_LOG}")


def read_log(spark: SparkSession, location: str) -> LogState:
    """What all entries together say; a file's latest status counts."""
    state = LogState()
    log = read_if_there(spark, f"{location.rstrip('/')}/{BATCH_LOG}", f"{ENTRY}, logged_at timestamp")
    for entry in sorted(log.collect(), key=lambda e: e["logged_at"]) if log is not None else ():
        if entry["batch"] is not None:
            state.batches.add(int(entry["batch"]))
        state.replaced |= {int(batch) for batch in entry["replaces"] or ()}
        state.files |= entry["files"] or {}
        state.columns += [column for column in entry["columns"] or () if column not in state.columns]
        state.held |= {name: int(batch) for name, batch in (entry["held"] or {}).items()}
    state.batches |= set(state.held.values())
    state.batches -= state.replaced
    state.held = {name: batch for name, batch in state.held.items() if state.files.get(name) == HELD and batch in state.batches}
    return state


def new_batch_id() -> int:
    """An id for rows that no ingestion batch brings: below zero, where the stream never counts, and never used before."""
    return -1 - secrets.randbelow(2**31 - 1)
