"""Test the stock reports against manually calculated expected rows."""

from datetime import date, datetime

from tallyhouse.kpi.queries import kpi_slow_moving_share_month_end
from tallyhouse.plans.queries import gold_product_month
from tallyhouse.stock import queries
from tests.support import assert_rows, deliveries, month, make_move_line, write_extracts

JANUARY, FEBRUARY, MARCH = map(month, ("2024-01", "2024-02", "2024-03"))


def make_valuation_layer(
    layer_id: int, day: str, product_id: int = 1, **overrides: object
) -> dict:
    """Build a valuation layer row created on ``day``, with ``write_date`` defaulting to its creation time."""
    defaults = {
        "id": layer_id,
        "product_id": product_id,
        "categ_id": 1,
        "create_date": f"{day} 08:00:00",
    }
    return {
        name: str(value)
        for name, value in {
            **defaults,
            "write_date": defaults["create_date"],
            **overrides,
        }.items()
    }


def test_aging_ignores_versions_written_after_as_of_date(spark, tmp_path):
    receipt = make_valuation_layer(1, "2025-05-31", remaining_qty=5, remaining_value=50)
    depleted = {
        **receipt,
        "remaining_qty": "0",
        "remaining_value": "0",
        "write_date": "2025-09-01 23:59:59",
    }
    extracts = write_extracts(tmp_path, stock_valuation_layer=[receipt, depleted])
    assert_rows(
        queries.stock_aging(spark, extracts, date(2025, 6, 30)),
        [(1, 30, 1, 5.0, 50.0, 1.0)],
    )
    assert_rows(queries.stock_aging(spark, extracts, date(2025, 9, 1)), [])


def test_aging_deduplicates_layers_and_uses_latest_version_with_null_value(
    spark, tmp_path
):
    receipt = make_valuation_layer(1, "2025-01-01", remaining_qty=5, remaining_value=50)
    depleted = {
        **receipt,
        "remaining_qty": "0",
        "remaining_value": "",
        "write_date": "2025-02-01 00:00:00",
    }
    recent = make_valuation_layer(2, "2025-06-01", remaining_qty=1, remaining_value=10)
    old = make_valuation_layer(
        3, "2024-06-30", remaining_qty=2, remaining_value=30, write_date=""
    )
    future = make_valuation_layer(
        4, "2025-07-01", remaining_qty=9, remaining_value=90, write_date=""
    )
    extracts = write_extracts(
        tmp_path, stock_valuation_layer=[receipt, depleted, recent, recent, old, future]
    )
    aging_df = queries.stock_aging(spark, extracts, date(2025, 6, 30))
    assert_rows(aging_df, [(1, 0, 1, 1.0, 10.0, 0.25), (1, 365, 1, 2.0, 30.0, 0.75)])


def test_turnover_divides_issues_by_average_of_opening_and_closing_value(
    spark, tmp_path
):
    issue = make_valuation_layer(2, "2024-01-20", quantity=-2, value=-20)
    layers = [
        make_valuation_layer(1, "2023-12-01", quantity=10, value=100),
        issue,
        issue,
        make_valuation_layer(3, "2024-03-15", quantity=0, value=-10),
        make_valuation_layer(4, "2024-03-16", quantity=-1, value=-10),
        make_valuation_layer(5, "2024-03-01", quantity=-1, value=-7, categ_id=""),
    ]
    extracts = write_extracts(tmp_path, stock_valuation_layer=layers)
    assert_rows(
        queries.inventory_turnover(spark, extracts, JANUARY, date(2024, 3, 15)),
        [
            (1, JANUARY, 100.0, 40.0, 60.0, 0.5),
            (1, FEBRUARY, 60.0, 0.0, 60.0, 0.0),
            (1, MARCH, 60.0, 0.0, 50.0, 0.0),
            (None, MARCH, 0.0, 7.0, -7.0, None),
        ],
    )


def test_split_delivery_delay_uses_last_transfer_when_none_are_open(spark, tmp_path):
    def make_picking(
        picking_id: str,
        backorder_id: str,
        state: str,
        scheduled_day: int,
        date_done: str = "",
    ) -> dict:
        timestamps = {
            "scheduled_date": f"2024-01-0{scheduled_day} 00:00:00",
            "date_done": date_done,
        }
        return {
            "id": picking_id,
            "backorder_id": backorder_id,
            "state": state,
            **timestamps,
        }

    pickings = [
        make_picking("1", "", "done", 2, "2024-01-02 00:00:00"),
        make_picking("2", "1.0", "assigned", 1),
        make_picking("2", "1.0", " Done", 1, "2024-01-04 12:00:00"),
        make_picking("3", "2", "cancel", 9),
        make_picking("4", "99", "done", 5, "2024-01-05 00:00:00"),
        make_picking("5", "4", "waiting", 6),
        make_picking("6", "", "done", 1),
        make_picking("7", "8", "done", 1),
        make_picking("8", "7", "done", 1),
    ]
    assert_rows(
        queries.backorder_split_deliveries(
            spark, write_extracts(tmp_path, stock_picking=pickings)
        ),
        [
            (1, 3, 0, datetime(2024, 1, 2), datetime(2024, 1, 4, 12), 2.5),
            (4, 2, 1, datetime(2024, 1, 5), datetime(2024, 1, 5), None),
        ],
    )


def write_three_product_extracts(directory) -> str:
    """Write extracts where January sales are high for product 1, low for product 2 and zero for product 3.

    Product 3 is missing from the product table. An additional product, 4, has a negative stock value.
    """
    stock_values = {1: 100, 2: 60, 3: 40, 4: -5}
    sales = [
        make_move_line("2024-01-20", "10"),
        make_move_line("2024-01-20", "9", "2"),
        make_move_line("2024-03-20", None),
    ]
    return write_extracts(
        directory,
        stock_valuation_layer=[
            make_valuation_layer(n, "2024-01-02", n, value=v, remaining_value=v)
            for n, v in stock_values.items()
        ],
        stock_move_line=sales,
        product_product=[
            {"id": n, "product_tmpl_id": template_id}
            for n, template_id in ("11", "21", "22", "43")
        ],
        product_template=[
            {
                "id": "1",
                "categ_id": "7",
                "name": """{'fr_FR': 'Table', 'en_US': "Kid's Desk"}""",
            },
            {"id": "2", "categ_id": "8", "name": "Chair"},
            {"id": "3", "categ_id": "", "name": "{'fr_FR': 'Lampe'}"},
        ],
        **deliveries("1"),
    )


def test_slow_stock_uses_lowest_category_id_per_product(spark, tmp_path):
    by_category_df = queries.slow_stock_by_category(
        spark, write_three_product_extracts(tmp_path)
    )
    assert_rows(
        by_category_df,
        [(JANUARY, 7, 2, 160.0, 1, 60.0, 0.375), (JANUARY, None, 2, 40.0, 0, 0.0, 0.0)],
    )


def test_unsold_stock_is_slow_moving_at_month_end(spark, tmp_path):
    shares_df = kpi_slow_moving_share_month_end(
        spark,
        write_three_product_extracts(tmp_path),
        since=JANUARY,
        as_of=date(2024, 2, 10),
    )
    assert_rows(
        shares_df,
        [(JANUARY, 200.0, 100.0, 0.5, False), (FEBRUARY, 200.0, 200.0, 1.0, False)],
    )


def test_product_mart_keeps_unmatched_months_and_products(spark, tmp_path, warehouse):
    mart_df = gold_product_month(
        spark, write_three_product_extracts(tmp_path / "extracts"), warehouse
    )
    assert_rows(
        mart_df.withColumn("demand_segment", mart_df.demand_segment.isNotNull()),
        [
            (1, JANUARY, "Kid's Desk", 7, True, 1, 10.0, 0, "none", True, 100.0),
            (1, MARCH, "Kid's Desk", 7, True, 1, None, 0, "none", True, None),
            (2, JANUARY, "Chair", 7, True, 1, 9.0, 1, "qty", True, 60.0),
            (3, JANUARY, None, None, False, 0, 0.0, 0, None, False, 40.0),
            (4, JANUARY, "{'fr_FR': 'Lampe'}", None, True, 0, 0.0, 0, None, False, 0.0),
        ],
    )
    assert warehouse.gold["product"].count() == 4


def test_stock_projection_applies_only_open_moves(spark, tmp_path):
    def make_move(
        move_id: int, picking_type_id: str, day: str, quantity: str, **overrides: str
    ) -> dict:
        planned = {
            "picking_type_id": picking_type_id,
            "date": f"2024-{day} 09:00:00",
            "product_qty": quantity,
        }
        return {
            "id": str(move_id),
            "product_id": "1",
            "state": "assigned",
            **planned,
            **overrides,
        }

    moves = [
        make_move(1, "2.0", "01-05", "4", state=" Waiting"),
        make_move(1, "2.0", "01-05", "4", state=" Waiting"),
        make_move(2, "2", "03-02", "3"),
        make_move(3, "1", "03-09", "10"),
        make_move(4, "2", "03-09", "8"),
        make_move(5, "2", "03-03", "99"),
        make_move(
            5, "2", "03-03", "99", state="done", write_date="2024-02-01 00:00:00"
        ),
        make_move(6, "3", "03-04", "99"),
        make_move(7, "2", "03-01", "0.004", product_id="2"),
    ]
    picking_types = [
        {"id": "1", "code": "INCOMING"},
        {"id": "2", "code": "outgoing"},
        {"id": "3", "code": "internal"},
    ]
    quant = {"id": "1", "product_id": "1", "quantity": "5"}
    quants = [{**quant, "location_usage": usage} for usage in ("internal", "transit")]
    extracts = write_extracts(
        tmp_path, stock_move=moves, stock_picking_type=picking_types, stock_quant=quants
    )
    assert_rows(
        queries.stock_projection(spark, extracts, MARCH),
        [
            (1, MARCH, 5.0, 0.0, 4.0, 1.0, False),
            (1, date(2024, 3, 2), 5.0, 0.0, 3.0, -2.0, True),
            (1, date(2024, 3, 9), 5.0, 10.0, 8.0, 0.0, False),
            (2, MARCH, 0.0, 0.0, 0.0, 0.0, False),
        ],
    )
