"""Tracks the writes a recurring workflow has processed, so that its next run reads only new files.

Stored files are immutable. The ledger holds coverage statistics for a set of writes, and is committed only after their
bronze rows are promoted and gold covers them. If a recorded write is missing, for example after a repair, the
statistics are recomputed from scratch.
"""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from wickline.operators import coverage
from wickline.operators.coverage import BRONZE, SILVER
from wickline.sources.lake import AssetTypes, Lake, count_files_by_write
from wickline.sources.replacement import VersionedTable


def _get_existing_writes(
    lake: Lake, asset_types: AssetTypes
) -> dict[str, Counter[str]]:
    return {
        BRONZE: count_files_by_write(lake.loaded(asset_types)),
        SILVER: count_files_by_write(lake.silver(asset_types)),
    }


@dataclass(frozen=True)
class WriteLedger:
    lake: Lake
    asset_types: AssetTypes
    table: VersionedTable
    counted: dict[str, dict[str, int]]

    @classmethod
    def open(cls, lake: Lake, asset_types: AssetTypes) -> WriteLedger:
        name = "all" if asset_types is None else "-".join(sorted(asset_types))
        table = VersionedTable(
            lake.spark, f"{lake.root}/ledger/{name}", coverage.COVERAGE_SCHEMA
        )
        if table.latest() < 0:
            return cls(lake, asset_types, table, {})
        recorded_writes = json.loads(table.note(table.latest()))
        existing_writes = _get_existing_writes(lake, asset_types)
        is_intact = all(
            file_counts.items() <= existing_writes[stage].items()
            for stage, file_counts in recorded_writes.items()
        )
        return cls(lake, asset_types, table, recorded_writes if is_intact else {})

    def uncounted(self, *stages: str) -> Lake:
        """Return a view of the lake that skips the already processed files of the given stages."""
        return replace(
            self.lake,
            skipped=frozenset(
                write_id for stage in stages for write_id in self.counted.get(stage, ())
            ),
        )

    def close(self) -> DataFrame:
        """Merge new files into the coverage statistics, overwrite these asset types in gold, and return the statistics."""
        unprocessed_lake = self.uncounted(BRONZE, SILVER)
        version = self.table.latest()
        bronze_df = unprocessed_lake.loaded(self.asset_types)
        silver_df = unprocessed_lake.silver(self.asset_types)
        coverage_df = coverage.compute_lake_coverage(bronze_df, silver_df)
        if self.counted:
            coverage_df = coverage.merge_coverage(
                coverage_df.unionByName(self.table.read(version))
            )
        coverage_df = self.table.stage(
            coverage_df,
            version + 1,
            json.dumps(
                {
                    BRONZE: count_files_by_write(bronze_df),
                    SILVER: count_files_by_write(silver_df),
                }
            ),
        )
        self.lake.replace_gold(coverage.to_gold(coverage_df), self.asset_types)
        self.table.commit(version + 1)
        return coverage_df
