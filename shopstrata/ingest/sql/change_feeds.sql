SELECT unnest([
    'cart_info', 'comment_info', 'coupon_use', 'favor_info', 'order_detail',
    'order_detail_activity', 'order_detail_coupon', 'order_info', 'order_refund_info',
    'order_status_log', 'payment_info', 'refund_payment', 'user_info'
]) AS feed
