"""Schemas and shared constants for the two input sources.

The *bill* holds kg of CO2 per SKU and category; the *usage* holds each project's share of each SKU. A row of either is
a *line*. They share only the join *key*, provider and SKU, which need not be unique in either source.
"""

from collections.abc import Mapping
from dataclasses import dataclass

KEY = ("provider", "sku")
CATEGORY_COLUMNS = ("product_category", "usage_category")
FULL_GRAIN = (*KEY, *CATEGORY_COLUMNS)
PROJECT_REGION = ("project_id", "region_name")

# Allowed values of the `allocation_method` column.
EXACT_MATCH = "exact_provider_plus_sku"
SHARED_OVERHEAD = "shared_overhead"

# Amounts up to this many kg are treated as rounding error.
MICRO_KG_THRESHOLD = 1e-6


@dataclass(frozen=True)
class SourceLayout:
    """Names and schema of an input source as a table, a spreadsheet and a correction feed.

    Attributes:
        name: Short name, used in messages and output names.
        table: Name of the raw table.
        sheet: Name of the sheet in a delivered workbook.
        row_id: Column that identifies a line and gives its position in the source.
        headers: Mapping of column name to spreadsheet header, in column order.
        measure: Name of the single numeric measure column.
        address: Key columns that match a correction to the lines it replaces.
        text_keys: Human-readable composite keys added during cleaning, mapped to their source columns.
    """

    name: str
    table: str
    sheet: str
    row_id: str
    headers: Mapping[str, str]
    measure: str
    address: tuple[str, ...]
    text_keys: Mapping[str, tuple[str, ...]]

    @property
    def columns(self) -> list[str]:
        """Names of the required columns."""
        return list(self.headers)

    @property
    def dimensions(self) -> list[str]:
        """Names of the required string columns."""
        return [column for column in self.headers if column != self.measure]

    @property
    def schema(self) -> str:
        """DDL schema of the raw table."""
        return f"{self.row_id} bigint, {self._fields}"

    @property
    def revision_schema(self) -> str:
        """DDL schema of the correction feed."""
        return f"revision_id bigint, change_type string, {self._fields}, revised_at timestamp, received_at timestamp"

    @property
    def _fields(self) -> str:
        return ", ".join(
            [
                *(f"{column} string" for column in self.dimensions),
                f"{self.measure} double",
            ]
        )


# Sheet names and headers match the delivered workbooks.
BILL = SourceLayout(
    name="bill",
    table="bill_skus",
    sheet="SKUs",
    row_id="bill_row",
    headers={
        "provider": "provider",
        "sku": "SKU Description",
        "product_category": "Product category",
        "usage_category": "Usage category",
        "emissions_kg": "Total emissions kgCO2",
    },
    measure="emissions_kg",
    address=FULL_GRAIN,
    text_keys={"bill_key_provider_sku": KEY, "bill_key_full_grain": FULL_GRAIN},
)

USAGE = SourceLayout(
    name="usage",
    table="project_sku_usage",
    sheet="Projects",
    row_id="usage_row",
    headers={
        "provider": "provider",
        "sku": "SKU Description",
        "project_id": "Project",
        "region_name": "Region",
        "input_share": "Emissions kgCO2 % of total emissions",
    },
    measure="input_share",
    address=(*KEY, "project_id"),
    text_keys={"project_key_provider_sku": KEY},
)

LAYOUTS = (BILL, USAGE)
