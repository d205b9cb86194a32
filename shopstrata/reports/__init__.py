"""The report layer. Each report is a history table that accumulates rows daily."""

from shopstrata.reports import audience, trade, visits

REPORTS = (
    visits.traffic_by_channel,
    visits.page_paths,
    audience.lost_and_returned_users,
    audience.retention,
    audience.new_and_active_users,
    audience.funnel,
    audience.first_time_buyers,
    audience.three_day_buyers,
    trade.time_to_pay,
    trade.orders_by_province,
    trade.coupon_usage,
)
