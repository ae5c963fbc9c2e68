"""Settings of one history (type-2 slowly changing dimension)."""

from __future__ import annotations

from dataclasses import dataclass

HASH_MD5 = "md5"
HASH_32 = "hash32"


class SchemaDrift(ValueError):
    """A tracked column is missing from a run or changed its type."""


@dataclass(frozen=True)
class ScdSpec:
    """How a source table becomes a history.

    key            business key columns (one or more, never NULL in an accepted run)
    tracked        raw source columns whose change opens a new version
    surrogate_key  name of the dense bigint key given to every version
    upper          tracked columns stored upper-cased (the fingerprint uses raw values)
    current_flag   name of the 'Y'/'N' flag column, or None for no flag
    close_missing  close open versions whose key is missing from a run (full extracts);
                   False treats every run as a partial extract
    effective_time source column holding the source's own change time; when set, a
                   key counts as changed when that time is later than its open
                   version's start, and versions start at that time (timestamp mode)
    hash_mode      'md5' (NULL-safe, length-prefixed MD5) or 'hash32' (Spark's 32-bit
                   ``hash``, for parity with histories fingerprinted that way)
    compare        'hash' compares fingerprints; 'values' compares the stored
                   (upper-cased) tracked values NULL-safely, for histories imported
                   without fingerprints
    earlier_tracked tracked column sets of earlier generations of the history; an
                   open version fingerprinted under one of them is unchanged when its
                   fingerprint matches that set and the columns added since are NULL
    """

    key: tuple[str, ...]
    tracked: tuple[str, ...]
    surrogate_key: str | None = None
    upper: tuple[str, ...] = ()
    current_flag: str | None = "current_flag"
    close_missing: bool = True
    effective_time: str | None = None
    hash_mode: str = HASH_MD5
    compare: str = "hash"
    earlier_tracked: tuple[tuple[str, ...], ...] = ()

    def __post_init__(self):
        if isinstance(self.key, str):
            object.__setattr__(self, "key", (self.key,))
        if isinstance(self.tracked, str):
            object.__setattr__(self, "tracked", (self.tracked,))
        if not self.key:
            raise ValueError("a history needs at least one business key column")
        if self.hash_mode not in (HASH_MD5, HASH_32):
            raise ValueError(f"unknown hash_mode {self.hash_mode!r}")
        if self.compare not in ("hash", "values"):
            raise ValueError(f"unknown compare mode {self.compare!r}")
        unknown = set(self.upper) - set(self.tracked)
        if unknown:
            raise ValueError(f"upper-cased columns must be tracked: {sorted(unknown)}")

    @classmethod
    def all_columns(cls, columns, key, exclude=("run_ts",), **options) -> "ScdSpec":
        """Track every column that is neither key nor excluded (a run column, say)."""
        key = (key,) if isinstance(key, str) else tuple(key)
        tracked = tuple(c for c in columns if c not in key and c not in set(exclude))
        return cls(key=key, tracked=tracked, **options)

    def with_tracked(self, tracked: tuple[str, ...]) -> "ScdSpec":
        return ScdSpec(
            key=self.key,
            tracked=tuple(tracked),
            surrogate_key=self.surrogate_key,
            upper=self.upper,
            current_flag=self.current_flag,
            close_missing=self.close_missing,
            effective_time=self.effective_time,
            hash_mode=self.hash_mode,
            compare=self.compare,
            earlier_tracked=self.earlier_tracked + (self.tracked,),
        )

    @property
    def audit_columns(self) -> list[str]:
        cols = ["row_hash", "scd_id", "updated_at", "valid_from", "valid_to"]
        if self.current_flag:
            cols.append(self.current_flag)
        return cols

    def history_columns(self) -> list[str]:
        """Column order of a stored history."""
        lead = [self.surrogate_key] if self.surrogate_key else []
        return lead + list(self.key) + list(self.tracked) + self.audit_columns
