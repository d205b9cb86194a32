"""Bootstrap a warehouse from historical raw data without backfilling every table."""

from datetime import date

from shopstrata.days import ALL_DAYS, Days
from shopstrata.dimensions import skus, user_history
from shopstrata.facts.interactions import cart_adds, cart_snapshots
from shopstrata.facts.orders import order_flow, order_lines, paid_lines
from shopstrata.facts.traffic import page_views
from shopstrata.operators.periods import LONGEST_PERIOD
from shopstrata.reports.audience import STREAK_PERIOD
from shopstrata.summaries import daily, rolling, to_date
from shopstrata.warehouse import Warehouse


def bootstrap_from_history(warehouse: Warehouse, last_day: date) -> None:
    """Materialize only the historical data required by daily runs after `last_day`.

    This covers the state tables, the summaries within the lookback window, and the facts needed to
    restate a day when late data arrives.
    """
    history_days = Days(last=last_day)
    latest_day = Days.only(last_day)
    lookback_days = latest_day.reaching_back(LONGEST_PERIOD - 1)
    warehouse.build_only(
        {
            order_lines: history_days,
            order_flow: history_days,
            cart_adds: history_days,
            user_history: history_days,
            daily.sessions: lookback_days,
            to_date.user_login_totals: latest_day,
        },
        {
            paid_lines: history_days,
            daily.user_orders: history_days,
            daily.user_sku_orders: lookback_days,
            daily.province_orders: lookback_days,
            to_date.user_order_totals: latest_day,
        },
    )


def store_report_inputs(warehouse: Warehouse, days: Days) -> None:
    """Materialize only the upstream data required by the reports for `days`."""
    lookback_days = days.reaching_back(LONGEST_PERIOD - 1)
    warehouse.build_only(
        {
            order_lines: ALL_DAYS,
            order_flow: ALL_DAYS,
            daily.sessions: lookback_days,
            to_date.user_login_totals: days.reaching_back(1),
            page_views: days,
            cart_snapshots: days,
            daily.user_cart_adds: days,
            daily.user_coupon_uses: days,
            daily.sku_favor_adds: days,
        },
        {
            daily.user_sku_orders: lookback_days,
            daily.province_orders: lookback_days,
            daily.user_orders: days.reaching_back(STREAK_PERIOD - 1),
            daily.user_payments: days,
            daily.visitor_pages: days,
            to_date.user_order_totals: days,
            skus: days,
        },
        {rolling.recent_user_sku_orders: days, rolling.recent_province_orders: days},
    )
