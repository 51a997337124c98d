"""Atomically publish a rebuilt star schema while reports are running.

Every load reassigns surrogate keys, so a report that joined one load's facts to another's dimensions would
silently return wrong results. Each load is therefore an immutable release with its own database and
directory. Creating a single marker file publishes all five tables at once, and a reader stays pinned to the
release that it opened.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.checks import verify_star
from starloom.plans.refresh import rebuild_star
from starloom.runtime import files
from starloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StarReleases:
    """The numbered releases under one location. Release n is stored in the database ``<name>_r<n>``."""

    spark: SparkSession
    name: str
    location: str

    def prepare(self, raw: DataFrame) -> int:
        """Build and verify the next release without exposing it to readers, and return its number.

        The number is reserved first, so failed or concurrent loads never share a directory.
        """
        release_number = max(self._numbers("claimed"), default=0) + 1
        files.create_file(self.spark, f"{self.location}/claimed/{release_number}")
        warehouse = self._warehouse(release_number)
        rebuild_star(warehouse, raw)
        verify_star(warehouse)
        return release_number

    def commit(self, release_number: int) -> None:
        """Make a prepared release visible to new readers."""
        files.create_file(self.spark, f"{self.location}/published/{release_number}")

    def publish(self, raw: DataFrame) -> int:
        """Prepare and commit a release. If the load or verification fails, readers stay on the previous release."""
        release_number = self.prepare(raw)
        self.commit(release_number)
        return release_number

    def published(self) -> list[int]:
        """Return the published release numbers in ascending order. Old releases are retained for active readers."""
        return self._numbers("published")

    def open(self) -> tuple[int, Warehouse]:
        """Return the number and warehouse of the latest published release.

        Call once per report, and read all tables from the returned warehouse.
        """
        release_numbers = self.published()
        if not release_numbers:
            raise LookupError(f"nothing is published under {self.location}")
        return release_numbers[-1], self._warehouse(release_numbers[-1])

    def _warehouse(self, release_number: int) -> Warehouse:
        return Warehouse.open(
            self.spark,
            f"{self.name}_r{release_number}",
            f"{self.location}/release_{release_number}",
        )

    def _numbers(self, state: str) -> list[int]:
        return sorted(
            map(int, files.list_names(self.spark, f"{self.location}/{state}"))
        )
