"""Parameters that define results: periods, windows, thresholds and policy.

All are frozen dataclasses so a job's configuration is a value that can be
logged, compared and passed to executors without surprises.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

SEED = 42

MINUTE_US = 60 * 1_000_000
DAY_US = 1440 * MINUTE_US


@dataclass(frozen=True)
class Period:
    """Inclusive range of calendar years (of the UTC event time)."""

    start: int
    end: int


@dataclass(frozen=True)
class ModelPeriods:
    train: Period
    val: Period
    test: Period


# Train / validation / test years of the two model versions.
PERIODS = {
    "v1": ModelPeriods(Period(1991, 2010), Period(2011, 2012), Period(2013, 2014)),
    "v2": ModelPeriods(Period(1991, 2017), Period(2018, 2018), Period(2019, 2020)),
}

# Encodings and fill values are fitted on the v1 training years for both versions.
FIT_PERIOD = PERIODS["v1"].train
DRIFT_YEAR = 2015


@dataclass(frozen=True)
class FeatureParams:
    """Look-back lengths of the behavioural features, in microseconds."""

    velocity_windows: dict = field(
        default_factory=lambda: {
            "60min": 60 * MINUTE_US,
            "1440min": 1440 * MINUTE_US,
            "30d": 30 * DAY_US,
            "365d": 365 * DAY_US,
        }
    )
    spend_windows: dict = field(
        default_factory=lambda: {"30d": 30 * DAY_US, "365d": 365 * DAY_US}
    )
    cross_card_window_us: int = 1440 * MINUTE_US
    min_spend_values: int = 3
    high_value_amount: float = 400.0
    zscore_clip: float = 10.0


FEATURES = FeatureParams()
COUNTS_ONLY = replace(FEATURES, spend_windows={})
SPEND_ONLY = replace(FEATURES, velocity_windows={})

# Error substrings that set the four error flags (case-sensitive).
ERROR_FLAG_PATTERNS = {
    "error_bad_cvv": "Bad CVV",
    "error_bad_expiration": "Bad Expiration",
    "error_bad_card": "Bad Card Number",
    "error_bad_pin": "Bad PIN",
}

# Risk tiers from least to most severe; the position is the tier rank.
TIER_ORDER = ["minimal", "low", "medium", "high", "critical"]


@dataclass(frozen=True)
class CostParams:
    false_alarm_cost: float = 2.0
    recall_floor: float = 0.75
    default_threshold: float = 0.60


COSTS = CostParams()

# The 38 model inputs, in the configured serving order (bound by name at scoring).
FEATURE_COLUMNS = [
    "amount", "is_refund", "is_high_value", "is_online",
    "error_bad_cvv", "error_bad_expiration", "error_bad_card", "error_bad_pin",
    "day_of_week", "is_weekend", "is_night", "hour_sin", "hour_cos",
    "minutes_since_last_txn", "mcc_frequency",
    "card_txn_count_60min", "card_txn_count_1440min", "card_txn_count_30d", "card_txn_count_365d",
    "card_spend_mean_30d", "card_spend_std_30d",
    "user_txn_count_60min", "user_txn_count_1440min", "user_txn_count_30d", "user_txn_count_365d",
    "user_spend_mean_30d", "user_spend_std_30d",
    "card_amount_zscore_30d", "user_amount_zscore_30d", "card_amount_zscore_365d",
    "user_is_new_city", "user_amount_zscore_365d",
    "card_is_new_state", "user_is_new_state", "card_is_new_city",
    "card_is_new_merchant", "user_is_new_merchant", "distinct_cards_used_1440min",
]
assert len(FEATURE_COLUMNS) == 38
