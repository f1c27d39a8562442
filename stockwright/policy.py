"""Business rule constants. Most jobs accept overrides as keyword arguments."""

from datetime import datetime

# Default as-of timestamp for reports. No job reads the system clock, so reruns are
# deterministic.
AS_OF = datetime(2025, 12, 31, 12)

# Factory capacity in working hours per calendar day, shared by all products.
DAILY_CAPACITY_HOURS = 160

# Multipliers on production cost: the markup for quotes and the default for new products.
QUOTE_MARKUP = 1.4
DEFAULT_MARGIN = 1.4

# Sales lookback window for stock coverage, and the sentinel coverage reported for unsold products.
SALES_WINDOW_DAYS = 30
UNSOLD_COVERAGE_DAYS = 9999

# A customer who has been inactive for more than this many days is considered lapsed.
LAPSE_DAYS = 90

# Bounds on a single labor price update, as multiples of the previous price.
MIN_PRICE_FACTOR = 0.1
MAX_PRICE_FACTOR = 2.0

# Inclusive ranges for whole-percent discounts, star ratings and order quantities.
DISCOUNT_RANGE = (0, 100)
RATING_RANGE = (1, 5)
ORDER_QUANTITY_RANGE = (1, 2**31 - 1)

# Maximum text lengths, in Unicode code points.
MAX_TEXT_LENGTH = 255
MAX_POSTAL_CODE_LENGTH = 20
