"""Build and parse snapshot file names, which encode the snapshot's type and date."""

import re
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, unix_date, when

# File name prefixes of unmerged and merged snapshots, followed by the date and ".csv".
UNMERGED_PREFIX = "1_processed_jobs_"
MERGED_PREFIX = "1_processed_merged_jobs_"

SNAPSHOT_NAME_PATTERN = rf"(?:{UNMERGED_PREFIX}|{MERGED_PREFIX})((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.csv"


class Snapshot(NamedTuple):
    """A snapshot's type and date. Sorts unmerged before merged, then by date; the maximum is the current snapshot."""

    is_merged: bool
    day: date

    @property
    def name(self) -> str:
        return f"{MERGED_PREFIX if self.is_merged else UNMERGED_PREFIX}{self.day.isoformat()}.csv"

    @classmethod
    def named(cls, name: str) -> "Snapshot | None":
        """Parse an exact snapshot file name. Return ``None`` for other files (backups, notes) and invalid dates."""
        match = re.fullmatch(SNAPSHOT_NAME_PATTERN, name)
        try:
            return match and cls(
                name.startswith(MERGED_PREFIX), date.fromisoformat(match[1])
            )
        except ValueError:
            return None


def snapshot_date(name: Column) -> Column:
    """Extract the date from a snapshot file name, or return null if the name is not a valid snapshot name."""
    return when(
        name.rlike(rf"\A{SNAPSHOT_NAME_PATTERN}\z"),
        regexp_extract(name, SNAPSHOT_NAME_PATTERN, 1).try_cast("date"),
    )


def is_merged(name: Column) -> Column:
    return name.startswith(MERGED_PREFIX)


def snapshot_priority(name: Column) -> Column:
    """Return a numeric sort key that matches the ordering of ``Snapshot``."""
    return is_merged(name).cast("int") * date.max.toordinal() + unix_date(
        snapshot_date(name)
    )
