"""Expected schemas of the input tables. Extra columns are allowed."""


def _build_string_schema(column_names: str) -> str:
    return ", ".join(f"`{name}` string" for name in column_names.split())


ERP_TABLES = {
    "sale_order": _build_string_schema(
        "id name date_order amount_total state partner_id user_id amount_untaxed invoice_status create_date write_date"
    ),
    "purchase_order": _build_string_schema(
        "id name partner_id state date_order date_planned amount_total user_id origin amount_untaxed date_approve "
        "create_date write_date"
    ),
    "stock_quant": _build_string_schema(
        "id product_id location_id quantity reserved_quantity lot_id location_usage"
    ),
    "stock_picking": _build_string_schema(
        "id picking_type_id partner_id company_id location_id location_dest_id name origin state move_type "
        "scheduled_date date_deadline date_done date has_deadline_issue is_locked printed note sale_id backorder_id "
        "user_id create_date write_date"
    ),
    "stock_picking_type": _build_string_schema(
        "id name code warehouse_id company_id active create_date write_date"
    ),
    "stock_move": _build_string_schema(
        "id picking_id product_id company_id partner_id location_id location_dest_id picking_type_id name reference "
        "origin state product_qty product_uom_qty quantity date date_deadline price_unit sale_line_id "
        "purchase_line_id create_date write_date"
    ),
    "stock_move_line": _build_string_schema(
        "id picking_id move_id product_id company_id location_id location_dest_id state reference "
        "description_picking lot_name quantity quantity_product_uom date create_date write_date"
    ),
    "stock_valuation_layer": _build_string_schema(
        "id product_id company_id categ_id stock_move_id account_move_id description quantity unit_cost value "
        "remaining_qty remaining_value price_diff_value create_date write_date"
    ),
    "product_product": _build_string_schema(
        "id product_tmpl_id default_code barcode create_date write_date"
    ),
    "product_template": _build_string_schema(
        "id name detailed_type type categ_id uom_id list_price sale_ok purchase_ok active create_date write_date"
    ),
}

# Amount column of each manually maintained plan (sales targets and purchase budgets).
PLAN_AMOUNTS = {"target_penjualan": "target_sales", "alokasi_anggaran": "budget"}

EXTRACTS = {
    **ERP_TABLES,
    "plan_sheet": _build_string_schema("sheet month target_sales budget"),
    "report_line": (
        "id bigint, model string, doc_name string, doc_date timestamp_ntz, state string, move_type string, "
        "payment_state string, partner_id bigint, country string, user_id bigint, team string, utm_source string, "
        "utm_medium string, product_id bigint, category string, quantity decimal(16, 2), "
        "price_subtotal decimal(16, 2), price_total decimal(16, 2), date_approve timestamp_ntz, "
        "date_planned timestamp_ntz, account_type string, balance decimal(16, 2)"
    ),
}
