"""Generate small, random test extracts with deliberately malformed values.

IDs come from narrow ranges, so every join has duplicate keys on both sides. Foreign keys are skewed:
a third of them reference ID 1. Dates cluster around month and reporting period boundaries.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

_EDGE_CASE_DATES = (
    "2022-11-30 2022-12-31 2023-01-01 2024-02-29 2024-03-10 2024-12-31 2025-01-01 2025-06-30 2025-07-01 2025-07-04 "
    "2025-07-05 2025-08-02 2025-09-01 2025-09-30 2025-10-01 2025-10-02 2025-10-03 2025-11-01 2025-11-15 2025-12-01 "
    "2025-12-02 2025-12-30 2025-12-31 2026-01-01"
).split()
_TIMES_OF_DAY = (
    "00:00:00",
    "02:30:00",
    "12:00:00.5",
    "12:00:00.500900",
    "23:59:59",
    "23:59:59.999999",
)
_INVALID_TIMESTAMPS = (
    "2025-02-30 10:00:00",
    "2025-11-05",
    "2025-11-05T10:00:00",
    "2025-11-05 24:00:00",
    "2025-11-05 10:00:00\n",
)
_INVALID_NUMBERS = ("nan", "inf", "5d", "1,5", " 5", "1e999", "0x10", "٣", "5\n", ".")
_EDGE_CASE_ID_FORMATS = (
    "{}.0",
    " {} ",
    "+{}",
    "00{}",
    "{}.7",
    "{}e0",
    "#{}",
    "{}\t",
    "-1",
    "9223372036854775808",
)
_LABELS = ("West", "west", "West ", "Île Varne", "～", "\U0001f600", "", None)


class _CellGenerator(random.Random):
    def mostly(self, valid_value, *edge_cases):
        return (
            valid_value
            if self.random() < 0.85
            else self.choice([*edge_cases, "", None])
        )

    def key(self, max_id: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(2, max_id)

    def own_id(self, max_id: int) -> str:
        return (self.mostly("{}", *_EDGE_CASE_ID_FORMATS) or "").format(
            self.randint(1, max_id)
        )

    def link(self, max_id: int) -> str | None:
        id_format = self.mostly("{}", *_EDGE_CASE_ID_FORMATS)
        return id_format and id_format.format(self.key(max_id))

    def number(self) -> str | None:
        return self.mostly(
            str(self.randint(-12, 40) / 4), "5.", ".5", "1e1", "-0.0", *_INVALID_NUMBERS
        )

    def moment(self) -> str:
        return f"{self.choice(_EDGE_CASE_DATES)} {self.choice(_TIMES_OF_DAY)}"

    def time(self) -> str | None:
        return self.mostly(self.moment(), *_INVALID_TIMESTAMPS)

    def word(self, *words: str) -> str | None:
        word = self.choice(words)
        return self.mostly(word, word.upper(), f" {word.title()} ", f"{word}\t")

    def optional(self, value):
        return value if self.random() < 0.85 else None

    def money(self) -> Decimal | None:
        return self.optional(Decimal(self.randint(-3, 8)) * Decimal("12.50"))

    def row(
        self, ids: int, times: str = "", numeric_columns: str = "", **cells
    ) -> dict:
        return {
            "id": self.own_id(ids),
            **{
                name: self.time()
                for name in ("create_date", "write_date", *times.split())
            },
            **{name: self.number() for name in numeric_columns.split()},
            **cells,
        }


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    cells = _CellGenerator(seed)
    table_specs = {
        "sale_order": (_generate_sale_order, 300),
        "purchase_order": (_generate_purchase_order, 300),
        "stock_picking": (_generate_picking, 240),
        "stock_move": (_generate_move, 200),
        "stock_move_line": (_generate_move_line, 1500),
        "stock_valuation_layer": (_layer, 700),
        "stock_quant": (_generate_quant, 200),
        "plan_sheet": (_generate_plan_row, 70),
    }
    tables = {
        name: [generate_row(cells) for _ in range(count)]
        for name, (generate_row, count) in table_specs.items()
    }
    with_duplicates = {
        name: rows + cells.sample(rows, len(rows) // 10)
        for name, rows in tables.items()
    }
    return {
        **with_duplicates,
        **_generate_dimensions(cells),
        "report_line": [_generate_report_line(cells, n) for n in range(2500)],
    }


def _generate_sale_order(cells: _CellGenerator) -> dict:
    return cells.row(
        80,
        "date_order",
        "amount_total amount_untaxed",
        name=cells.mostly(f"DOC{cells.key(60)}"),
        state=cells.word("draft", "sent", "sale", "sale", "done", "cancel"),
        partner_id=cells.link(4),
        user_id=cells.link(4),
        invoice_status=cells.word("no", "invoiced"),
    )


def _generate_purchase_order(cells: _CellGenerator) -> dict:
    return cells.row(
        120,
        "date_order date_planned date_approve",
        "amount_total amount_untaxed",
        name=cells.mostly(f"DOC{cells.key(200)}"),
        state=cells.word(
            "draft",
            "sent",
            "to approve",
            "purchase",
            "purchase",
            "done",
            "done",
            "cancel",
        ),
        partner_id=cells.link(8),
        user_id=cells.link(4),
        origin=cells.choice(_LABELS),
    )


def _generate_picking(cells: _CellGenerator) -> dict:
    return cells.row(
        90,
        "scheduled_date date_deadline date_done date",
        name=cells.choice(_LABELS),
        picking_type_id=cells.link(6),
        origin=cells.word(f"DOC{cells.key(200)}"),
        state=cells.word(
            "done", "done", "done", "assigned", "waiting", "confirmed", "cancel"
        ),
        has_deadline_issue=cells.word("True", "False"),
        backorder_id=cells.own_id(100) if cells.random() < 0.6 else "",
        partner_id=cells.link(4),
        user_id=cells.link(4),
    )


def _generate_move(cells: _CellGenerator) -> dict:
    foreign_keys = {
        "picking_id": cells.link(90),
        "product_id": cells.link(30),
        "location_dest_id": cells.link(5),
    }
    return cells.row(
        60,
        "date date_deadline",
        "product_qty product_uom_qty quantity price_unit",
        **foreign_keys,
    )


def _generate_move_line(cells: _CellGenerator) -> dict:
    return cells.row(
        900,
        "date",
        "quantity quantity_product_uom",
        move_id=cells.link(65),
        product_id=cells.link(30),
        state=cells.word("done", "done", "done", "cancel"),
        lot_name=cells.choice(_LABELS),
    )


def _layer(cells: _CellGenerator) -> dict:
    foreign_keys = {
        "product_id": cells.link(30),
        "stock_move_id": cells.link(65),
        "categ_id": cells.link(5),
    }
    return cells.row(
        40, "", "quantity value remaining_qty remaining_value", **foreign_keys
    )


def _generate_quant(cells: _CellGenerator) -> dict:
    foreign_keys = {
        "product_id": cells.link(35),
        "location_id": cells.link(15),
        "lot_id": cells.link(15),
    }
    usage = cells.word("internal", "internal", "customer")
    return cells.row(
        150, "", "quantity reserved_quantity", location_usage=usage, **foreign_keys
    )


def _generate_plan_row(cells: _CellGenerator) -> dict:
    return {
        "sheet": cells.word("target_penjualan", "alokasi_anggaran") or "other",
        "month": cells.mostly(
            cells.choice([cells.moment(), cells.choice(_EDGE_CASE_DATES)]),
            ' Total, "x"\r\nå ',
            "month",
        ),
        "target_sales": cells.number(),
        "budget": cells.number(),
    }


def _generate_dimensions(cells: _CellGenerator) -> dict[str, list[dict]]:
    """Generate dimension tables whose IDs are unique as strings but collide once parsed ('1', '01', '+1')."""
    id_variants = ["01", "+1", " 2 ", "3.0", ""]
    codes = [
        "outgoing",
        "incoming",
        " Outgoing ",
        "incoming",
        "",
        "OUTGOING",
        "incoming",
        "outgoing",
        None,
        "outgoing",
    ]
    type_ids = [*map(str, range(1, 6)), *id_variants]
    return {
        "stock_picking_type": [
            cells.row(1, id=key, code=code) for key, code in zip(type_ids, codes)
        ],
        "product_product": [
            cells.row(
                1,
                id=key,
                product_tmpl_id=cells.link(14),
                default_code=cells.choice(_LABELS),
            )
            for key in [*map(str, range(1, 25)), *id_variants]
        ],
        "product_template": [
            cells.row(
                1,
                "",
                "list_price",
                id=key,
                type=cells.word("product", "consu"),
                categ_id=cells.link(5),
            )
            for key in [*map(str, range(1, 12)), *id_variants]
        ],
    }


def _generate_report_line(cells: _CellGenerator, line_id: int) -> dict:
    model = cells.choice(["sale", "sale", "purchase", "invoice", "ledger"])
    is_order = model in ("sale", "purchase")
    states = (
        [model, model, "done", "sent", "to approve"] if is_order else ["posted"] * 4
    )
    doc_date = datetime.fromisoformat(cells.moment())
    return {
        "id": line_id,
        "model": model,
        "doc_name": cells.word(f"DOC{cells.key(60)}") or "",
        "doc_date": cells.optional(doc_date),
        "state": cells.word(*states, "draft", "cancel") or "",
        "move_type": cells.word(
            "out_invoice", "out_invoice", "out_refund", "in_invoice"
        ),
        "payment_state": cells.word("not_paid", "partial", "paid"),
        "country": cells.word("Arvenia", "Belmoor", "Île Varne", "Galdory"),
        "category": cells.word("Desks", "Chairs", "Café sets", "Lamps", "Beds"),
        "account_type": cells.word(
            "asset_receivable", "income", "income_other", "expense_direct_cost"
        ),
        "date_approve": cells.optional(
            doc_date - timedelta(hours=cells.randint(0, 60))
        ),
        "date_planned": cells.optional(doc_date + timedelta(days=19)),
        **{
            name: cells.optional(cells.key(25))
            for name in ("partner_id", "user_id", "product_id")
        },
        **{
            name: cells.choice(_LABELS) for name in ("team", "utm_source", "utm_medium")
        },
        **{
            name: cells.money()
            for name in ("quantity", "price_subtotal", "price_total", "balance")
        },
    }
