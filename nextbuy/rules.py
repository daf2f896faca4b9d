"""Business rules for order eligibility and recommendation ranking."""

from dataclasses import dataclass, fields
from datetime import time

MAIN_SITE_ID = 1
ACTIVE_STATUS = 1

# Scheduled times of the two daily jobs. Backfilled runs are also stamped with these times.
DEFAULT_RUN_TIME = time(2)
DEFAULT_PUBLISH_TIME = time(3)


@dataclass(frozen=True)
class EligibilityRules:
    """Order eligibility filters. Orders with a null status or channel are always excluded."""

    # Order status codes to exclude and sales channels to include.
    rejected_statuses: tuple[int, ...] = (0, 10)
    accepted_sources: tuple[int, ...] = (1, 2, 13, 14, 15, 20, 21)


@dataclass(frozen=True)
class Ranking:
    """Parameters for ranking candidates into recommendation lists.

    Attributes:
        neighbours: Maximum model rows per purchased product, ranked by frequency.
        full_support: Minimum order count for a product's scores to receive full weight.
        list_size: Maximum products per customer, ranked by weight.
    """

    neighbours: int = 20
    full_support: int = 300
    list_size: int = 30

    def __post_init__(self) -> None:
        for field in fields(self):
            if getattr(self, field.name) < 1:
                raise ValueError(f"{field.name} must be at least 1")
