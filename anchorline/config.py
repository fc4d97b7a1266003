"""Business vocabulary and date windows of the activation-propensity feature jobs.

Every hard-coded rule of the feature definitions lives here as plain data, so
operators stay generic and a different programme can be described by another
instance of the same dataclasses.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Vocabulary:
    """Codes that decide which purchases are in scope and how they are labelled."""

    # Business codes: the fuel code, then the store codes.  Matching is exact
    # (case-sensitive), so lower-case variants are out of scope.
    fuel_businesses: tuple[str, ...] = ("FUEL",)
    store_businesses: tuple[str, ...] = ("KIOSK", "SHOP")
    # Sales channels and the authorizer that make a purchase a personal one.
    channels: tuple[str, ...] = ("CAJA", "POSES", "APPPERSONAS")
    authorizer: str = "PERSONAS"
    # Raw tender spellings folded into one canonical tender name, in the
    # order the rules are applied; any other value passes unchanged.
    payment_synonyms: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("CREDITO", ("TARJETA DE CREDITO", "CREDITO POS")),
        ("DEBITO", ("TARJETA DE DEBITO", "DEBITO POS")),
        ("EFECTIVO", ("EFECTIVO", "DINERO")),
        ("APP PAGO", ("APP PAGO", "APP PAGO QR")),
    )
    # Marketing event types that count as a send and as an open (exact text).
    email_sent_type: str = "Sent"
    email_open_type: str = "Open"
    email_bounce_type: str = "Bounce"
    # Content-exposure gate on app event names (SQL LIKE, case-sensitive,
    # '_' matches any one character).
    event_gate: tuple[str, ...] = (
        "%visualizacion_promo%",
        "%visualizacion_cupo%",
        "%visualizacion_cata%",
    )
    # Substrings that mark a gated event as a catalog, coupon or promo view.
    catalog_marker: str = "cata"
    coupon_marker: str = "cup"
    promo_marker: str = "promo"
    # Peak hours of the till clock, inclusive ranges.
    peak_hours: tuple[tuple[int, int], ...] = ((7, 9), (18, 20))
    # Category labels written to the output.
    fuel_label: str = "fuel"
    store_label: str = "store"

    @property
    def businesses(self) -> tuple[str, ...]:
        return self.fuel_businesses + self.store_businesses


@dataclass(frozen=True)
class FeatureWindow:
    """Date bounds shared by every feature group of one feature matrix.

    ``tx_from``/``tx_until`` bound the purchase history (inclusive dates) in
    which purchase gaps are computed; ``email_before`` bounds the stacked
    e-mail log (exclusive, as a timestamp at midnight) and may be ``None``.
    ``fact_before`` is the largest anchor date of the cohort: every fact scan
    is pruned to dates before it, which is safe because each feature only
    uses facts dated before the user's own anchor.
    """

    tx_from: dt.date | None
    tx_until: dt.date | None
    email_before: dt.date | None
    fact_before: dt.date | None
    trailing_months: tuple[int, ...] = (1, 3, 6)


@dataclass(frozen=True)
class TrainingParams:
    """Labelled training matrix: anchor is the first activation, else the cutoff."""

    history_start: dt.date = dt.date(2024, 1, 1)
    cutoff: dt.date = dt.date(2025, 6, 1)
    registered_from: dt.date = dt.date(2024, 1, 1)
    registered_to: dt.date = dt.date(2025, 3, 1)
    min_tx: int | None = 2

    def window(self) -> FeatureWindow:
        return FeatureWindow(
            tx_from=self.history_start,
            tx_until=self.cutoff - dt.timedelta(days=1),
            email_before=self.cutoff,
            fact_before=self.cutoff,
        )


@dataclass(frozen=True)
class ScoringParams:
    """Scoring matrix at one as-of date for recent users that have not activated."""

    as_of: dt.date = dt.date(2025, 9, 30)
    lookback_months: int = 4
    min_tx: int = 2

    @property
    def window_start(self) -> dt.date:
        return add_months(self.as_of, -self.lookback_months)

    def window(self) -> FeatureWindow:
        return FeatureWindow(
            tx_from=self.window_start,
            tx_until=self.as_of,
            email_before=self.as_of + dt.timedelta(days=1),
            fact_before=self.as_of,
        )


@dataclass(frozen=True)
class LabelParams:
    """Outcome window of the realized labels (inclusive dates)."""

    start: dt.date = dt.date(2025, 10, 1)
    end: dt.date = dt.date(2025, 10, 7)


@dataclass(frozen=True)
class SnapshotParams:
    """Feature snapshot of every registered user at one date."""

    as_of: dt.date = dt.date(2025, 11, 1)
    history_months: int = 12

    def window(self) -> FeatureWindow:
        return FeatureWindow(
            tx_from=add_months(self.as_of, -self.history_months),
            tx_until=self.as_of - dt.timedelta(days=1),
            email_before=None,
            fact_before=self.as_of,
        )


@dataclass(frozen=True)
class SkewParams:
    """When a join key counts as hot: it holds at least ``min_rows`` rows."""

    min_rows: int = 1_000_000
    # A cohort (or other dimension unique on its key) is broadcast only when
    # its counted rows are at most this many; beyond it, shuffle joins with
    # the hot-key split are used.
    broadcast_rows: int = 2_000_000


@dataclass(frozen=True)
class Settings:
    vocabulary: Vocabulary = field(default_factory=Vocabulary)
    training: TrainingParams = field(default_factory=TrainingParams)
    scoring: ScoringParams = field(default_factory=ScoringParams)
    labels: LabelParams = field(default_factory=LabelParams)
    snapshot: SnapshotParams = field(default_factory=SnapshotParams)
    skew: SkewParams = field(default_factory=SkewParams)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar-month shift that keeps the day, clamped to the month's end."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    if month == 12:
        last = 31
    else:
        last = (dt.date(year, month + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


DEFAULT = Settings()
