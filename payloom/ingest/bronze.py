"""A warehouse's view of Bronze: the union of the base input tables and the rows it has ingested."""

from pyspark.sql import DataFrame

from payloom.erp import BAAN, ERPS, SAP, Erp
from payloom.ingest.sap import CHANGE_COLUMNS, CURRENT_STATE_MERGE
from payloom.operators.frames import union_all
from payloom.silver.rules import BAAN_ORIGIN
from payloom.silver.withdrawn import read_withdrawals, exclude_withdrawn
from payloom.sources.inputs import LOAD_ID, Inputs, conform
from payloom.storage.table import Table, Warehouse

_ERP_OF_TABLE = {erp.table: erp for erp in ERPS}

# Columns that determine whether an ingested row supersedes other rows.
_RANKING_COLUMNS = {BAAN: BAAN_ORIGIN, SAP: CHANGE_COLUMNS}


class ExtendedInputs(Inputs):
    """The base inputs, with the warehouse's ingested rows added to Bronze and its withdrawn loads excluded.

    The base tables are never modified or copied, so rows added to them later are also included.
    """

    def __init__(self, base_inputs: Inputs, warehouse: Warehouse):
        super().__init__(base_inputs.spark, base_inputs.location)
        self.given = base_inputs
        self.warehouse = warehouse

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema. The SAP table is returned in its current state."""
        erp = _ERP_OF_TABLE.get(name)
        ingested = self.warehouse.table(name)
        if erp is None:
            return self.given.as_stored(name)
        withdrawals = read_withdrawals(self.warehouse)
        if not ingested.exists():
            return exclude_withdrawn(self.given.as_stored(name), erp, withdrawals)
        combined = union_all(
            [self.given.table(name), ingested.read()], fill_missing=True
        )
        active_rows = exclude_withdrawn(combined, erp, withdrawals)
        return (
            CURRENT_STATE_MERGE.show(CURRENT_STATE_MERGE.reduce(active_rows))
            if erp is SAP
            else active_rows
        )

    def history_of(self, erp: Erp) -> DataFrame:
        """Return a source system's Bronze rows in the history schema. Ingested Baan rows keep their lineage columns."""
        if erp is BAAN and self.warehouse.table(erp.table).exists():
            return conform(erp, self.as_stored(erp.table), BAAN_ORIGIN)
        return super().history_of(erp)

    def arrivals_of(self, erp: Erp) -> DataFrame:
        """Return the base and ingested rows of every load. The refresh must apply withdrawals and SAP changes."""
        base_rows = self.given.arrivals_of(erp)
        ingested = self.warehouse.table(erp.table)
        if not ingested.exists():
            return base_rows
        ingested_rows = conform(
            erp, ingested.read(), [LOAD_ID, *_RANKING_COLUMNS.get(erp, ())]
        )
        return union_all([base_rows, ingested_rows], fill_missing=True)

    def quarantine(self, erp: Erp) -> Table:
        """Return the quarantine table for a source system's rejected records."""
        return self.warehouse.table(f"quarantine_{erp.name.lower()}")

    def ingest_targets(self, erp: Erp) -> tuple[Table, Table]:
        """Return the target Bronze and quarantine tables for Baan, Oracle or Workday."""
        return self.warehouse.table(erp.table), self.quarantine(erp)
