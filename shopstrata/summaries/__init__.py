"""Summary layer: daily aggregates and the rolling and to-date aggregates derived from them."""

from itertools import chain

from shopstrata.facts.interactions import cart_adds
from shopstrata.facts.orders import order_lines, paid_lines
from shopstrata.summaries import daily, rolling, sketches, to_date

# Maps facts partitioned by event date to the daily summaries affected by their late-arriving rows.
EVENT_DAY_SUMMARIES = {
    order_lines: (daily.user_sku_orders, daily.user_orders, daily.province_orders),
    cart_adds: (daily.user_cart_adds,),
    paid_lines: (daily.user_payments,),
}
LANDING_DAY_SUMMARIES = (
    daily.user_coupon_uses,
    daily.sku_favor_adds,
    daily.sessions,
    daily.visitor_pages,
)
DAILY_SUMMARIES = (*chain(*EVENT_DAY_SUMMARIES.values()), *LANDING_DAY_SUMMARIES)
SKETCHES = (sketches.visitor_sketches,)

ROLLING_SUMMARIES = (rolling.recent_user_sku_orders, rolling.recent_province_orders)
TO_DATE_SUMMARIES = (to_date.user_order_totals, to_date.user_login_totals)
