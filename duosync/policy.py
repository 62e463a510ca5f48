"""Per-table sync policy and the closed lists of its settings."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIRECTIONS = ("BIDIRECTIONAL", "A_TO_B", "B_TO_A", "DISABLED")
MODES = ("INSERT", "UPDATE", "INSERT_UPDATE")
STRATEGIES = ("SOURCE_A_WINS", "SOURCE_B_WINS", "ERROR_ON_CONFLICT")

# Diff and plan vocabulary.
INSERT_TO_A = "INSERT_TO_A"
INSERT_TO_B = "INSERT_TO_B"
CONFLICT_CANDIDATE = "CONFLICT_CANDIDATE"
UPDATE_TO_A = "UPDATE_TO_A"
UPDATE_TO_B = "UPDATE_TO_B"
CONFLICT = "CONFLICT"
DIRECTION_FORCED = "DIRECTION_FORCED"


@dataclass(frozen=True)
class TablePolicy:
    """How one table syncs.  Defaults are those given to discovered tables."""

    table_name: str
    enabled: str = "Y"
    direction: str = "BIDIRECTIONAL"
    sync_mode: str = "INSERT_UPDATE"
    conflict_strategy: str = "ERROR_ON_CONFLICT"
    priority: int = 100
    excluded_columns: tuple[str, ...] = field(default_factory=tuple)
    key_columns: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self):
        if self.direction not in DIRECTIONS:
            raise ValueError(f"direction {self.direction!r} not in {DIRECTIONS}")
        if self.sync_mode not in MODES:
            raise ValueError(f"sync_mode {self.sync_mode!r} not in {MODES}")
        if self.conflict_strategy not in STRATEGIES:
            raise ValueError(f"conflict_strategy {self.conflict_strategy!r} not in {STRATEGIES}")
        if self.priority is None or self.priority <= 0:
            raise ValueError("priority must be > 0")

    @property
    def active(self) -> bool:
        return self.enabled == "Y" and self.direction != "DISABLED"

    def with_mode(self, mode: str | None) -> "TablePolicy":
        """The policy under a run's mode override (not stored)."""
        return self if mode is None else replace(self, sync_mode=mode)


def policy_from_row(row) -> TablePolicy:
    d = row.asDict()
    return TablePolicy(
        table_name=d["table_name"],
        enabled=d.get("enabled") or "Y",
        direction=d.get("direction") or "BIDIRECTIONAL",
        sync_mode=d.get("sync_mode") or "INSERT_UPDATE",
        conflict_strategy=d.get("conflict_strategy") or "ERROR_ON_CONFLICT",
        priority=int(d.get("priority") or 100),
        excluded_columns=tuple(d.get("excluded_columns") or ()),
        key_columns=tuple(d.get("key_columns") or ()),
    )


def lookup_policy(policies: DataFrame, table_name: str) -> TablePolicy | None:
    """The policy of one table from a normalised policy DataFrame (one small config row)."""
    rows = policies.filter(F.col("table_name") == table_name.strip().upper()).limit(1).collect()
    return policy_from_row(rows[0]) if rows else None
