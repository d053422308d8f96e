"""Network constants, cost assumptions and reporting dates."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

LAMPORTS_PER_SOL = 1_000_000_000

# Epoch-to-date mapping: the epoch duration and a reference epoch with a known start date.
DAYS_PER_EPOCH = 2.5
ANCHOR_EPOCH = 950
ANCHOR_DATE = date(2026, 4, 2)

# Period lengths used to project daily income.
DAYS_PER_MONTH = 30
DAYS_PER_YEAR = 365

# Cumulative share threshold for the Nakamoto coefficient, in percent.
NAKAMOTO_PERCENT = 33

# A daily count of rewarded pubkeys at or above this limit is treated as an export error.
VALIDATOR_COUNT_SANITY_LIMIT = 10_000


@dataclass(frozen=True)
class OperatingCosts:
    """Validator operating costs: vote fees in SOL per day and hardware in USD per month."""

    vote_sol: Decimal = Decimal("1.1")
    low_hardware_usd: int = 1000
    mid_hardware_usd: int = 2000
    high_hardware_usd: int = 3000

    @property
    def vote_lamports(self) -> int:
        return round(self.vote_sol * LAMPORTS_PER_SOL)


@dataclass(frozen=True)
class FeeSplit:
    """Base and priority shares of block fees, which can be recomputed from a fee export."""

    base: Decimal = Decimal("0.218")
    priority: Decimal = Decimal("0.782")


@dataclass(frozen=True)
class ExtractWindow:
    """The range of full UTC days extracted by a weekly run, excluding the run date."""

    run_date: date = date(2026, 4, 9)
    days: int = 90

    @property
    def first_date(self) -> date:
        return self.run_date - timedelta(days=self.days)


@dataclass(frozen=True)
class ReportScope:
    """As-of dates and epochs for the revenue and share reports.

    ``current_epoch`` is still in progress, so its MEV is excluded. ``finished_epochs`` is the
    number of earlier epochs in the MEV table.
    """

    snapshot_date: date = date(2026, 4, 2)
    current_epoch: int = 950
    first_block_date: date = date(2026, 3, 1)
    finished_epochs: int = 4
