"""The fact layer: one table per business process."""

from shopstrata.facts import after_sale, interactions, orders, traffic

# Fact tables built by the daily job. Payments depend on order lines, so they run in a second stage.
FACT_STAGES = (
    (
        interactions.cart_adds,
        orders.order_lines,
        orders.order_flow,
        interactions.cart_snapshots,
        interactions.coupon_uses,
        interactions.favor_adds,
        traffic.registrations,
        traffic.logins,
        traffic.page_views,
    ),
    (orders.paid_lines,),
)
FACTS = tuple(table for stage in FACT_STAGES for table in stage)

# Fact tables that no report depends on; built only when requested by name.
OPTIONAL_FACTS = (
    after_sale.comments,
    after_sale.refund_requests,
    after_sale.refund_payments,
    traffic.actions,
    traffic.displays,
    traffic.app_starts,
    traffic.client_errors,
)
