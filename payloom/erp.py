"""Configuration for the four ERP source systems: Bronze column names, expected values and load thresholds."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from payloom.schema import APPROVED, COMMON_COLUMNS, COMMON_TYPES, PENDING


@dataclass(frozen=True, eq=False)
class Erp:
    """Configuration for one invoice source system.

    Attributes:
        name: the value of ``source_system`` in its rows.
        table: the Bronze table name.
        common_columns: source names for the common columns, in Silver order.
        own_columns: source-specific columns: the company or tenant, then the document type if any.
        statuses: mapping from source approval statuses to Silver statuses.
        terms: mapping from source payment terms to the number of days until payment is due.
        currencies: the expected invoice currencies.
        stale_after: the maximum age of the latest load before the source is considered stale.
        outage_after: the maximum gap between consecutive loads before it counts as an outage.
        second_names: aliases for the common columns that the source also uses.
    """

    name: str
    table: str
    common_columns: tuple[str, ...]
    own_columns: tuple[str, ...]
    statuses: Mapping[str, str]
    terms: Mapping[str, int]
    currencies: tuple[str, ...]
    stale_after: timedelta
    outage_after: timedelta
    second_names: tuple[str, ...] = ()

    @property
    def record_types(self) -> dict[str, str]:
        """Mapping from source column names to data types, in Bronze order."""
        common_types = dict(
            zip(self.common_columns, COMMON_TYPES.values(), strict=True)
        )
        return common_types | dict.fromkeys(self.own_columns, "string")

    @property
    def bronze_types(self) -> dict[str, str]:
        """The Bronze schema: the source columns followed by the ingestion timestamp."""
        return self.record_types | {"loaded_at": "timestamp_ntz"}

    @property
    def aliases(self) -> dict[str, str]:
        """Mapping from Bronze column names to their aliases, where defined."""
        return dict(zip(self.common_columns, self.second_names))


SAP = Erp(
    name="SAP",
    table="bronze_sap_ap_invoices",
    common_columns=(
        "sap_invoice_id",
        "sap_invoice_number",
        "sap_vendor_id",
        "sap_vendor_name",
        "sap_invoice_date",
        "sap_due_date",
        "sap_amount",
        "sap_currency",
        "sap_payment_terms",
        "sap_po_number",
        "sap_line_desc",
        "sap_gl_account",
        "sap_cost_center",
        "sap_status",
        "sap_created_at",
    ),
    second_names=COMMON_COLUMNS,
    own_columns=("sap_company_code", "sap_document_type"),
    statuses={"APPROVED": APPROVED, "PENDING": PENDING},
    terms={"NET30": 30, "NET60": 60},
    currencies=("EUR", "GBP", "USD"),
    stale_after=timedelta(minutes=15),
    outage_after=timedelta(hours=2),
)

ORACLE = Erp(
    name="ORACLE",
    table="bronze_oracle_ap_invoices",
    common_columns=(
        "ora_invoice_id",
        "ora_invoice_number",
        "ora_vendor_id",
        "ora_vendor_name",
        "ora_invoice_date",
        "ora_due_date",
        "ora_amount",
        "ora_currency",
        "ora_payment_terms",
        "ora_po_number",
        "ora_line_desc",
        "ora_gl_account",
        "ora_cost_center",
        "ora_status",
        "ora_created_at",
    ),
    second_names=(
        "inv_id",
        "inv_num",
        "supplier_id",
        "supplier_name",
        "inv_date",
        "payment_due_date",
        "total_amount",
        "currency",
        "terms_code",
        "purchase_order",
        "description",
        "account_code",
        "dept_code",
        "status",
        "creation_date",
    ),
    own_columns=("oracle_org_id", "oracle_source"),
    statuses={"VALIDATED": APPROVED, "PENDING": PENDING},
    terms={"N30": 30, "N60": 60},
    currencies=("EUR", "GBP", "USD"),
    stale_after=timedelta(hours=1),
    outage_after=timedelta(hours=2),
)

BAAN = Erp(
    name="BAAN",
    table="bronze_baan_ap_invoices",
    common_columns=(
        "ban_invoice_id",
        "ban_invoice_ref",
        "ban_vendor_code",
        "ban_vendor_desc",
        "ban_inv_date",
        "ban_pay_date",
        "ban_amount",
        "ban_curr",
        "ban_pay_terms",
        "ban_po_ref",
        "ban_line_desc",
        "ban_gl_code",
        "ban_cost_ctr",
        "ban_status",
        "ban_created",
    ),
    own_columns=("ban_company",),
    statuses={"POSTED": APPROVED, "APPROVED": APPROVED, "PENDING": PENDING},
    terms={"N30": 30, "N60": 60},
    currencies=("EUR", "GBP"),
    stale_after=timedelta(hours=24),
    outage_after=timedelta(hours=36),
)

WORKDAY = Erp(
    name="WORKDAY",
    table="bronze_workday_ap_invoices",
    common_columns=(
        "wd_invoice_id",
        "wd_invoice_num",
        "wd_supplier_id",
        "wd_supplier_name",
        "wd_invoice_date",
        "wd_due_date",
        "wd_amount",
        "wd_currency",
        "wd_pay_terms",
        "wd_po_number",
        "wd_memo",
        "wd_ledger_account",
        "wd_cost_center",
        "wd_approval_status",
        "wd_created_date",
    ),
    own_columns=("wd_tenant_id",),
    statuses={"Approved": APPROVED, "In Review": PENDING},
    terms={"Net 30": 30, "Net 60": 60},
    currencies=("EUR", "GBP", "USD"),
    stale_after=timedelta(hours=1),
    outage_after=timedelta(hours=2),
)

ERPS = (SAP, ORACLE, BAAN, WORKDAY)

# Source systems added to the original two-source Silver table. Acceptance checks focus on these.
NEW_ERPS = (BAAN, WORKDAY)

# Baan cost center formats. The new format applies on and after the cutover date.
OLD_BAAN_COST_CENTER_PATTERN = "BC-[0-9A-Z]{2}"
NEW_BAAN_COST_CENTER_PATTERN = "BC-[0-9A-Z]{3}"
BAAN_COST_CENTER_CUTOVER_DATE = date(2025, 1, 1)


def get_erps_by_name(names: Iterable[str]) -> tuple[Erp, ...]:
    """Return the named source systems, deduplicated. Raise ``ValueError`` if a name is unknown or none is given."""
    requested_names = set(names)
    known_names = [erp.name for erp in ERPS]
    if unknown_names := sorted(requested_names.difference(known_names)):
        raise ValueError(
            f"unknown source systems {unknown_names}; choose from {known_names}"
        )
    if not requested_names:
        raise ValueError(f"name at least one source system of {known_names}")
    return tuple(erp for erp in ERPS if erp.name in requested_names)
