"""Recovery drill: inject a failure in a test warehouse to show that a retry repairs a partial refresh."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.plans.refresh import rebuild_star
from starloom.runtime.retry import with_retries
from starloom.sources.warehouse import Warehouse


class InjectedRefreshError(RuntimeError):
    """Raised by the recovery drill to simulate a refresh failure."""


@dataclass(frozen=True)
class FailingWarehouse(Warehouse):
    """A warehouse that fails immediately after the ``stop_after`` table is replaced."""

    stop_after: str

    def swap_in(self, table: str) -> None:
        super().swap_in(table)
        if table == self.stop_after:
            raise InjectedRefreshError(f"the refresh stopped after replacing {table}")


def simulate_restart(warehouse: Warehouse, raw_df: DataFrame, stop_after: str) -> None:
    """Run a refresh that fails after replacing ``stop_after``, log the failure, and retry once without cleanup."""
    failing_warehouse = FailingWarehouse(
        warehouse.spark, warehouse.database, warehouse.location, stop_after
    )
    warehouses = iter([failing_warehouse, warehouse])
    load_id = uuid.uuid4().hex
    with_retries(lambda: rebuild_star(next(warehouses), raw_df, load_id), retries=1)
