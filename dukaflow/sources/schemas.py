"""Declared schemas of the ERP extract tables.

Every source table is read with the schema below instead of the one found in
the files, so that a table written by another tool (or a column that drifted
from decimal to double) fails at read time rather than deep inside a report.
Quantities and prices are ``decimal(18,4)``, unit factors ``decimal(18,6)`` and
timestamps are local wall-clock time without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

DEC = "decimal(18,4)"
FAC = "decimal(18,6)"
TS = "timestamp_ntz"


def _ddl(*columns: str) -> str:
    return ", ".join(columns)


SOURCE_SCHEMAS: dict[str, str] = {
    "product_category": _ddl("id bigint", "name string", "parent_id bigint"),
    "product": _ddl(
        "id bigint",
        "default_code string",
        "name string",
        "active boolean",
        "sale_ok boolean",
        "can_stock boolean",
        "categ_id bigint",
        f"list_price {DEC}",
        f"standard_price {DEC}",
        f"weight {DEC}",
        "uom_name string",
        f"reorder_min {DEC}",
        f"reorder_max {DEC}",
        "reorder_active boolean",
        f"create_date {TS}",
    ),
    "res_partner": _ddl(
        "id bigint",
        "name string",
        "phone string",
        "is_agent boolean",
        "user_id bigint",
        "associate_id bigint",
        "route_id bigint",
        "route_name string",
        "depot string",
        "location_name string",
        "latitude double",
        "longitude double",
        "tags array<string>",
        f"create_date {TS}",
    ),
    "sale_order": _ddl(
        "id bigint",
        "name string",
        "state string",
        "date_order date",
        "date_delivery date",
        f"confirmation_date {TS}",
        f"create_date {TS}",
        "partner_id bigint",
        "customer_id bigint",
        "associate_id bigint",
        f"amount_total {DEC}",
        "islayaway boolean",
        f"payments array<{DEC}>",
        "redelivery_dates array<date>",
    ),
    "sale_order_line": _ddl(
        "id bigint",
        "order_id bigint",
        "product_id bigint",
        "name string",
        f"product_uom_qty {DEC}",
        f"price_unit {DEC}",
        f"delivery_sync struct<qty: {DEC}, balance: {DEC}, receipt_ref: string, "
        f"date_sync: {TS}, date_delivery: date, processed: boolean>",
    ),
    "requisition_line": _ddl(
        "id bigint",
        "requisition_id bigint",
        f"requisition_date {TS}",
        f"create_date {TS}",
        "product_id bigint",
        "uom_name string",
        f"uom_factor {FAC}",
        f"product_qty {DEC}",
        f"qty_to_purchase {DEC}",
        f"pending_in {DEC}",
        f"pending_out {DEC}",
        f"qty_available {DEC}",
        "category string",
    ),
    "purchase_line": _ddl(
        "id bigint",
        "order_id bigint",
        "order_name string",
        "state string",
        "supplier_id bigint",
        "warehouse string",
        f"create_date {TS}",
        f"date_order {TS}",
        f"date_planned {TS}",
        "product_id bigint",
        "uom_name string",
        f"uom_factor {FAC}",
        f"product_qty {DEC}",
    ),
    "stock_move": _ddl(
        "id bigint",
        "product_id bigint",
        "uom_name string",
        f"uom_factor {FAC}",
        f"product_qty {DEC}",
        "picking_id bigint",
        "purchase_order_id bigint",
        "purchase_line_id bigint",
        "sale_id bigint",
        "location_id bigint",
        "location_dest_id bigint",
        "state string",
        f"scheduled_date {TS}",
        f"write_date {TS}",
    ),
    "invoice_line": _ddl(
        "id bigint",
        "invoice_id bigint",
        "number string",
        "type string",
        "state string",
        "receipt_ref string",
        "date_invoice date",
        "partner_id bigint",
        "product_id bigint",
        "uom_name string",
        f"uom_factor {FAC}",
        f"quantity {DEC}",
        f"price_unit {DEC}",
        f"create_date {TS}",
        "sale_line_ids array<bigint>",
    ),
    "return_line": _ddl(
        "id bigint",
        "return_id bigint",
        "code string",
        "ref string",
        "partner_id bigint",
        f"date {TS}",
        f"create_date {TS}",
        "product_id bigint",
        "reason_code string",
        f"product_returned_quantity {DEC}",
        f"unit_sale_price {DEC}",
    ),
    "pricelist_item": _ddl(
        "id bigint",
        "pricelist_id bigint",
        "pricelist_name string",
        "product_id bigint",
        f"fixed_price {DEC}",
        f"min_quantity {DEC}",
        "date_start date",
        "date_end date",
    ),
    "audit_line": _ddl(
        "id bigint",
        "log_id bigint",
        "model string",
        "res_id bigint",
        "record_name string",
        "field string",
        "old_value string",
        "new_value string",
        "user_id bigint",
        f"write_date {TS}",
    ),
}
