"""Parameters of the cleaning rules and the encounter detector.

Every threshold the pipeline uses lives here as a frozen dataclass field, so a
job can be re-run with different settings (another study area, a wider
candidate radius, a different jump limit) without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Mean Earth radius used by every great-circle distance, km.
EARTH_RADIUS_KM = 6371.0
# One knot in km/s (1.852 km per hour).
KNOT_KM_S = 1.852 / 3600.0
# Semi-major axis of WGS-84, the radius of spherical Web Mercator, metres.
WEB_MERCATOR_RADIUS_M = 6378137.0


@dataclass(frozen=True)
class Circle:
    """A circular geofence on the sphere."""

    center_lat: float = 55.225
    center_lon: float = 14.245
    radius_km: float = 92.6


@dataclass(frozen=True)
class CleaningRules:
    """Rules that turn raw position reports into the detector's track table."""

    area: Circle = field(default_factory=Circle)
    # Transponder classes and navigational states that count as a moving ship.
    classes: tuple[str, ...] = ("Class A",)
    under_way: tuple[str, ...] = ("Under way using engine", "Under way sailing")
    # Speed band in knots, inclusive.
    min_sog: float = 1.0
    max_sog: float = 40.0
    # Course must lie in this range; 511 is the "not available" code.
    max_cog: float = 360.0
    # Name fragments of rescue craft; matched as substrings of the lower-cased name.
    rescue_fragments: tuple[str, ...] = ("rescue", "sar")
    # Implied speed above which a report is a GPS jump: 40 knots in km/s.
    max_jump_speed_km_s: float = 0.020578
    # Downsampling bucket, seconds.
    bucket_s: int = 30
    # Optional half-open report-time period [start, end), as UTC text.
    period_start: str | None = None
    period_end: str | None = None


@dataclass(frozen=True)
class DetectorParams:
    """Parameters of the proximity join, the signals, the score and the gates."""

    # Fragments of harbour service craft names (substrings of the lower-cased name).
    service_fragments: tuple[str, ...] = ("pilot", "danpilot", "svitzer", "loods", "lootsman")
    # Whole words of harbour service craft names.
    service_words: tuple[str, ...] = ("tug",)
    # Course above which it is unknown; 360 and 511 also mean unknown.
    max_known_cog: float = 359.9
    min_sog: float = 0.5
    cell_deg: float = 0.02
    bucket_s: int = 30
    candidate_radius_km: float = 0.20
    collision_radius_km: float = 0.15
    cpa_horizon_s: float = 600.0
    parallel_eps: float = 1e-10
    cog_diff_deg: float = 10.0
    # Gates applied to a pair summary.
    max_span_s: int = 1800
    min_points: int = 2
    min_v_depth_km: float = 0.001
    min_closing_speed: float = 0.0
    min_cog_diff_frac: float = 0.20
    min_dist_stddev_km: float = 0.001
    min_cpa_valid_frac: float = 0.10
    # Reported rows of the diagnostics and the ranking.
    diagnostic_rows: int = 50
    ranked_rows: int = 20
    # Half-width of the trajectory window around an incident, seconds.
    trajectory_half_window_s: int = 600
    # "exact" pairs across cell edges; "same_cell" pairs only inside one cell.
    neighborhood: str = "exact"
    # Width of a time chunk used to split long tracks and long pairs across tasks.
    chunk_s: int = 6 * 3600

    def with_(self, **changes) -> "DetectorParams":
        return replace(self, **changes)


DEFAULT_RULES = CleaningRules()
DEFAULT_PARAMS = DetectorParams()
