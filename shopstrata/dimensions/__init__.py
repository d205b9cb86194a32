"""The dimension layer: users, products, geography, promotions and the calendar."""

from shopstrata.dimensions.places import provinces
from shopstrata.dimensions.products import skus
from shopstrata.dimensions.promotions import (
    activities,
    coupons,
    promotion_channels,
    promotion_positions,
)
from shopstrata.dimensions.users import user_history

DIMENSIONS = (
    user_history,
    skus,
    provinces,
    coupons,
    activities,
    promotion_positions,
    promotion_channels,
)
