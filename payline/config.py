"""Business rules of the commission system, as one frozen set of parameters.

Every rate, threshold and domain that the payout, reconciliation, validation
and anomaly jobs use lives here, so that a team can change a rule in one place
and every operator picks it up through its ``rules`` argument.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Valid labels of the employee master and of the monthly tables.
REGIONS = ("North", "South", "East", "West")
ROLES = ("SDR", "AE", "Manager")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Display names of the anomaly types in exported tables.
ANOMALY_TYPE_LABELS = {
    "PAYOUT_OUTLIER": "Payout Outlier",
    "MOM_SPIKE": "MoM Spike",
    "MISSING_VALUE": "Missing Value",
    "NEGATIVE_SALE": "Negative Sale",
}

# Monthly target band per role, in whole currency units: [low, high).
TARGET_BANDS = {"SDR": (20_000, 35_000), "AE": (40_000, 70_000), "Manager": (80_000, 120_000)}


@dataclass(frozen=True)
class PayoutRules:
    """Parameters of one payout cycle."""

    high_pct: float = 10.0          # bonus rate when sales beat the target
    base_pct: float = 5.0           # bonus rate otherwise
    high_rate: float = 0.10         # the same rates as fractions, used by reconciliation
    base_rate: float = 0.05
    expected_rate: float = 0.05     # expected payout as a share of target
    z_threshold: float = 2.5        # payout outlier: |z| above this
    spike_threshold: float = 1.5    # month-over-month rise above +150%
    months_analyzed: int = 12
    regions: tuple = REGIONS
    roles: tuple = ROLES
    months: tuple = MONTHS
    target_bands: dict = field(default_factory=lambda: dict(TARGET_BANDS))
    duplicate_sample_size: int = 10
    invalid_preview_size: int = 5
    top_k: int = 10


DEFAULT_RULES = PayoutRules()
