"""The invoice schema shared by all sources, using Silver column names."""

from dataclasses import dataclass

APPROVED = "APPROVED"
PENDING = "PENDING"
UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class Field:
    """A common column and its Silver constraints. The constraints are not enforced in Bronze."""

    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = True


COMMON_FIELDS = (
    Field("invoice_id", max_length=20),
    Field("invoice_number", max_length=30),
    Field("vendor_id", max_length=15),
    Field("vendor_name", max_length=100),
    Field("invoice_date", "date"),
    Field("due_date", "date"),
    Field("invoice_amount", "decimal(18,2)"),
    Field("currency_code", max_length=3),
    Field("payment_terms", max_length=20),
    Field("po_number", max_length=20, required=False),
    Field("line_description", max_length=200, required=False),
    Field("gl_account", max_length=20),
    Field("cost_center", max_length=20),
    Field("approval_status", max_length=20),
    Field("created_at", "timestamp_ntz"),
)

TEXT_FIELDS = tuple(field for field in COMMON_FIELDS if field.type == "string")
COMMON_COLUMNS = tuple(field.name for field in COMMON_FIELDS)
COMMON_TYPES = {field.name: field.type for field in COMMON_FIELDS}
REQUIRED_COLUMNS = tuple(field.name for field in COMMON_FIELDS if field.required)
SILVER_COLUMNS = (*COMMON_COLUMNS, "source_system")

# Vendor ids are only unique within a source system.
VENDOR_KEYS = ("source_system", "vendor_id")
