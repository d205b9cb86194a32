"""Codes from the shop's dictionary table that are used in warehouse logic."""

# Code groups: the parent_id of their entries in the dictionary table.
PAYMENT_TYPES = "11"
APPRAISALS = "12"
REFUND_REASONS = "13"
ACTIVITY_TYPES = "31"
COUPON_TYPES = "32"
COUPON_RANGES = "33"

# Individual codes.
REFUND_PAID = "0705"
ORDER_FINISHED = "1004"
GOOD_APPRAISAL = "1201"
PAYMENT_SUCCEEDED = "1602"
