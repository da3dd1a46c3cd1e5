"""Tests for report queries on small datasets against hand-computed results."""

from datetime import date, datetime, timedelta

from leadhouse.history.queries import open_lead_backlog
from leadhouse.matching.queries import buyer_seller_matches
from leadhouse.quality.queries import reconcile_sales
from leadhouse.reports.queries import campaign_attribution, payment_schedule
from tests.building import december, make_rows, write_source
from tests.comparing import assert_same_rows


def test_attribution_credits_customer_campaigns_within_90_day_window(spark, tmp_path):
    reserved_at = december(10, 12)
    leads = make_rows(
        "id customer_id campaign created_at",
        (1, 7, "too early", reserved_at - timedelta(days=90, seconds=1)),
        (2, 7, "spring", reserved_at - timedelta(days=90)),
        (3, 7, "", december(1)),
        (4, 7, "spring", reserved_at),
        (5, 7, "winter", reserved_at),
        (6, 7, "too late", reserved_at + timedelta(seconds=1)),
        (7, None, "nobody", december(1)),
    )
    sales = make_rows(
        "id lead_id unit_value date_of_reservation",
        (1, 3, 900.9, reserved_at),
        (2, 7, 50.0, reserved_at),
    )
    result = campaign_attribution(
        spark, write_source(tmp_path, raw_leads=leads, raw_sales=sales)
    )
    assert_same_rows(
        result, [("spring", 1, 900, 0, 0, 600.0), ("winter", 0, 0, 1, 900, 300.0)]
    )


def test_payment_schedule_starts_month_after_signing_and_adds_remainder_to_last_instalment(
    spark, tmp_path
):
    sales = make_rows(
        "id unit_value years_of_payment date_of_contraction sale_category",
        (1, 101.9, 0.25, datetime(2022, 11, 30), "New"),
        (2, 50.0, None, december(1), "New"),
        (3, 1.0, 0.125, december(31), None),
        (4, 70.0, 1.0, None, "New"),
        (5, 0.9, 1.0, december(1), "New"),
    )
    expected = [
        (date(2022, 12, 1), "New", 1, 33),
        (date(2023, 1, 1), "New", 2, 83),
        (date(2023, 2, 1), "New", 1, 35),
        (date(2023, 1, 1), None, 1, 0),
        (date(2023, 2, 1), None, 1, 1),
    ]
    assert_same_rows(
        payment_schedule(spark, write_source(tmp_path, raw_sales=sales)), expected
    )


def test_backlog_counts_leads_by_end_of_day_state(spark, tmp_path):
    leads = make_rows(
        "id user_id status_name created_at updated_at",
        (1, 1, "New", december(28, 9), None),
        (1, 1, "Meeting", december(28, 9), december(30, 9)),
        (1, 1, "Lost", december(28, 9), december(30, 23)),
        (1, 2, None, december(28, 9), december(31)),
        (2, 1, "New", december(29), december(29)),
    )
    source_dir = write_source(
        tmp_path, raw_leads=leads, agents=[{"user_id": 1, "department": "North"}]
    )
    north_rows = [
        (date(2022, 12, day), "North", "New", count)
        for day, count in {28: 1, 29: 2, 30: 1, 31: 1}.items()
    ]
    assert_same_rows(
        open_lead_backlog(spark, source_dir),
        [*north_rows, (date(2022, 12, 31), None, None, 1)],
    )


def test_matches_sellers_to_open_buyers_within_10_percent_of_price(spark, tmp_path):
    leads = make_rows(
        "id buyer seller budget area_id status_name commercial",
        (1, True, True, 100.0, 1, None, None),
        (2, True, None, 110.9, 1, "New", False),
        (3, True, False, 90.0, 1, "won", None),
        (4, True, False, 89.9, 1, "New", None),
        (5, True, False, 100.0, 1, "Won", None),
        (6, True, False, 100.0, 1, "New", True),
        (7, False, True, 100.0, 2, "New", None),
    )
    result = buyer_seller_matches(spark, write_source(tmp_path, raw_leads=leads))
    assert_same_rows(result, [(1, 2, 2, 110), (7, 0, None, None)])


def test_reconciliation_flags_late_sales_as_missed_and_updated_sales_as_stale(
    spark, tmp_path
):
    first_day = date(2022, 12, 6)
    second_day = date(2022, 12, 7)
    sales = make_rows(
        "id date_of_reservation unit_value imported_on",
        (1, december(5, 10), 100.0, first_day),
        (1, december(5, 10), 120.0, second_day),
        (2, december(4), 200.2, first_day),
        (2, december(4), 200.9, second_day),
        (3, december(5), 300.0, second_day),
        (4, december(5, 1), 400.0, second_day),
        (5, None, 500.0, first_day),
    )
    month = date(2022, 12, 1)
    expected = [
        (month, "stale", 1, 120, 100),
        (month, "same", 2, 600, 600),
        (month, "missed", 1, 300, 0),
    ]
    result = reconcile_sales(spark, write_source(tmp_path, raw_sales=sales))
    assert_same_rows(result, [*expected, (None, "missed", 1, 500, 0)])
