"""Client-specific configuration for the conversion rules."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class ClientProfile:
    """Settings for parsing and validating a client's order books.

    Attributes:
        name: Client name as it appears in upload metadata and its accounts' legal names.
        party_prefix: Prefix before the grade letter in the client's account names.
            Defaults to the client name followed by a space.
        footer_rows: Number of trailing rows in each book that hold totals and signatures.
        sparse_percent: Optional columns populated in at most this percentage of a book's rows
            are treated as accidental input and cleared.
        diamond_stone: Stone code of the rows that count towards a line's diamond totals.
        weight_tolerance: Maximum deviation of an ordered diamond weight from the master value.
        production_lead_days: Number of days before delivery that production must finish.
    """

    name: str = "Example Retail"
    party_prefix: str | None = None
    footer_rows: int = 4
    sparse_percent: int = 1
    diamond_stone: str = "DRD-IGI"
    weight_tolerance: Decimal = Decimal("0.03")
    production_lead_days: int = 5

    @property
    def account_prefix(self) -> str:
        return f"{self.name} " if self.party_prefix is None else self.party_prefix

    @property
    def tolerance_percent(self) -> str:
        """The weight tolerance formatted as a percentage for remarks and messages."""
        return f"{(self.weight_tolerance * 100).normalize():f}"


DEFAULT_PROFILE = ClientProfile()
SECOND_CLIENT = ClientProfile(name="Sample Gems")
