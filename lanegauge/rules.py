"""Configurable thresholds for ingestion, indexing and reporting."""

from dataclasses import dataclass


@dataclass(frozen=True)
class IngestRules:
    """Validation thresholds for ingesting a monthly file.

    Attributes:
        min_rows: Minimum row count. Fewer rows suggest a truncated download.
        max_unlabelled_share: Warn if the fraction of rows with no commodity label exceeds this.
    """

    min_rows: int = 100_000
    max_unlabelled_share: float = 0.10


@dataclass(frozen=True)
class IndexRules:
    """Settings for selecting comparable freight and scoring its rate changes.

    Attributes:
        vehicle_pattern: Case-insensitive regular expression searched for in the vehicle class.
        min_km: Minimum distance for a route to count as long haul.
        top_n: Number of busiest lanes that are candidates for the basket.
        min_density: Minimum tonnes per trip. Below this, price per tonne is a poor market signal.
        max_volatility: Maximum standard deviation of a lane's monthly log changes.
        min_history: Minimum number of prior observations before a lane is scored or modelled.
        mad_floor: Lower bound on the score's scale, to avoid extreme scores on very stable lanes.
    """

    vehicle_pattern: str = "tractocam"
    min_km: float = 200.0
    top_n: int = 20
    min_density: float = 10.0
    max_volatility: float = 0.20
    min_history: int = 12
    mad_floor: float = 0.02

    def __post_init__(self) -> None:
        if not isinstance(self.top_n, int) or self.top_n < 1:
            raise ValueError(
                "top_n must be a positive number; the network index takes every lane"
            )


@dataclass(frozen=True)
class BulletinRules:
    """Thresholds for reporting rate changes in a bulletin.

    Attributes:
        headline_trips: Minimum trips in the month for a lane to be highlighted.
        headline_density: Minimum tonnes per trip in the month for a lane to be highlighted.
        standout_pct: Deviation from the market change at which a lane counts as a standout.
        stable_pct: Changes smaller than this are reported as stable.
    """

    headline_trips: int = 500
    headline_density: float = 12.0
    standout_pct: float = 8.0
    stable_pct: float = 3.0


@dataclass(frozen=True)
class OutlierRules:
    """Thresholds for flagging a row's price as an outlier within its lane and month.

    Attributes:
        min_rows: Minimum number of rows in a lane-month for outlier detection to apply.
        max_score: Maximum robust z-score before a row is flagged as an outlier.
        mad_floor: Lower bound on the scale of the z-score.
    """

    min_rows: int = 5
    max_score: float = 3.5
    mad_floor: float = 0.02
