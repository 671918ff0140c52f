"""The exchange's business rules and default time parameters for queries."""

from dataclasses import dataclass

HOUR = 3_600
DAY = 86_400


@dataclass(frozen=True)
class Market:
    """Configuration for swap valuation and token rating eligibility.

    Attributes:
        native_token: Address of the unit of account.
        native_decimals: Decimal places of the native token.
        platform: Label of the exchange in the trade views.
        window_seconds: Length of a rating's lookback window, ending at its build time.
        build_seconds: Interval between scheduled builds.
        price_trades: Number of latest trades per side (buy and sell) used to compute a price.
        significant_volume: Direct volume that a token must exceed, in whole native tokens,
            before its price is used to value other tokens.
        listing_rank: Tokens ranked beyond this threshold are listed regardless of volume.
        listing_volume: Volume that any other token must exceed to be listed.
    """

    native_token: str = (
        "0:7e57a11c0de5b3f1946d20c8ab7f3e6159d4c2807bfa6e13d58c94027ab1f6e3"
    )
    native_decimals: int = 9
    platform: str = "default"
    window_seconds: int = DAY
    build_seconds: int = 1_200
    price_trades: int = 3
    significant_volume: int = 100
    listing_rank: int = 100
    listing_volume: int = 10

    def builds(self, start: int, end: int) -> range:
        """Return the scheduled build times from `start` to `end` inclusive, in epoch seconds."""
        return range(start + -start % self.build_seconds, end + 1, self.build_seconds)


MARKET = Market()

# Default reporting period, in epoch seconds. Jobs that write data take explicit time arguments.
PERIOD_START = 1_709_251_200  # 2024-03-01 00:00 UTC
BUILD_TIME = 1_709_856_000  # 2024-03-08 00:00 UTC, where the stored tables end
FEED_BUILD_TIME = 1_709_920_800  # 2024-03-08 18:00 UTC, where the raw feed ends
TRAINING_CUTOFF = BUILD_TIME - DAY
PERIOD_BUILDS = MARKET.builds(PERIOD_START + 1, BUILD_TIME)
LAST_DAY_BUILDS = MARKET.builds(BUILD_TIME - DAY + 1, BUILD_TIME)
