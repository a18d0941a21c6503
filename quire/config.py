"""Business codes and run parameters, kept in one place.

The code lists below are the distributor's and accounting system's own values;
rules compare them as exact text.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone


@dataclass(frozen=True)
class Rules:
    """Code lists and literals used by the order-line and movement rules."""

    # Return codes that also send the goods to the damage location.
    damage_codes: tuple[str, ...] = (
        "20", "50", "2001", "2002", "2008", "2009", "2020", "2501", "2509", "3501", "3509", "3520",
    )
    # Return codes that are not damage: the return is credited but stock is not damaged.
    non_damage_return_codes: tuple[str, ...] = ("2018", "3508")
    # Accounts whose lines are never billed.
    excluded_accounts: tuple[str, ...] = ("000799074", "000647955")
    # Account whose lines are billed to their ship-to account instead.
    ship_to_billed_account: str = "000808073"
    # ISBN placeholders and the excluded ISBN prefix.
    placeholder_isbns: tuple[str, ...] = ("0", "")
    excluded_isbn_prefix: str = "97814629"
    # First order id of every batch.
    order_id_start: int = 6300

    # Warehouse SANs: the distributor's main site (prefix) and its damage site.
    main_site_prefix: str = "631760"
    damage_site: str = "6318681"
    # Activity codes of the movement feed.
    ignored_activity: tuple[str, ...] = ("SS", "IM", "RT")
    from_damage_activity: tuple[str, ...] = ("??", "HS", "HD")
    to_damage_activity: tuple[str, ...] = ("DT",)
    to_main_activity: tuple[str, ...] = ("TC", "TD", "TE", "TN", "TH")
    transfer_po_prefix: str = "IPS_TRANS_"

    # Stock positions: the main site SAN and the inventory codes of the two extracts.
    position_site: str = "631760X"
    locked_invcode: str = "QH"
    in_process_invcode: str = "OP"

    @property
    def return_codes(self) -> tuple[str, ...]:
        return self.damage_codes + self.non_damage_return_codes


RULES = Rules()


@dataclass(frozen=True)
class BatchSpan:
    """The batch days a run considers, first and last inclusive.

    A batch is named for the business day; its files carry the next day (the run date).
    Stock file names carry no year, so a span may cover at most one year.
    """

    first: date = date(2026, 4, 6)
    last: date = date(2026, 5, 31)

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"batch span ends before it starts: {self.first} .. {self.last}")
        if (self.last - self.first).days >= 365:
            raise ValueError("stock feed names carry no year; a batch span must be shorter than a year")

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


DEFAULT_SPAN = BatchSpan()

# Listing cut-off used to decide which batches a late file forces to rerun.
DEFAULT_RERUN_CUTOFF = datetime(2026, 5, 15, 0, 0, 0, tzinfo=timezone.utc)

# Day rerun by hand when no date is given.
DEFAULT_RERUN_DAY = date(2026, 4, 20)

FEEDS: tuple[str, ...] = ("transactions", "movements", "positions")
