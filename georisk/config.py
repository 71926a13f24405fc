"""Parameters of the risk model.

Every region-specific or model constant lives in one frozen object so that a job
can be re-aimed (another box, a finer grid, other weights) without touching the
operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Source header of each raw field, in the order the delivered CSV files carry them.
# These are the Chinese column titles of the national accident open-data files.
SOURCE_HEADERS: tuple[tuple[str, str], ...] = (
    ("發生日期", "occur_date"),
    ("發生時間", "time_hhmmss"),
    ("發生月份", "month"),
    ("事故類別名稱", "severity"),
    ("處理單位名稱警局層", "police_unit"),
    ("發生地點", "location_text"),
    ("天候名稱", "weather"),
    ("道路型態大類別名稱", "road_type"),
    ("經度", "lng"),
    ("緯度", "lat"),
    ("死亡受傷人數", "casualties"),
    ("當事者順位", "party_seq"),
    ("當事者區分", "party_type"),
    ("當事者事故發生時年齡", "party_age"),
    ("速限-第1當事者", "speed_limit"),
    ("肇因研判子類別名稱-主要", "cause"),
)

# Labels inside the casualty text: deaths, then injuries ("死亡1;受傷4").
DEATH_LABEL = "死亡"
INJURY_LABEL = "受傷"

# Exact category values the grid counts.
FATAL_CLASS = "A1"
INJURY_CLASS = "A2"
RAIN_WEATHER = "雨"
INTERSECTION_ROAD = "交岔路"

# A city is two or three leading characters followed by county (縣) or city (市).
CITY_PATTERN = r"^(.{2,3}[縣市])"


@dataclass(frozen=True)
class Box:
    """Inclusive latitude/longitude bounds in degrees."""

    lat_min: float = 21.5
    lat_max: float = 26.5
    lng_min: float = 119.0
    lng_max: float = 122.5


@dataclass(frozen=True)
class RiskConfig:
    """All defaults of the batch build and the location queries."""

    box: Box = field(default_factory=Box)
    # Cells per degree: 100 gives 0.01-degree cells (about 1.1 km), 1000 gives 0.001.
    cells_per_degree: int = 100
    death_weight: int = 10
    injury_weight: int = 3
    accident_weight: int = 1
    high_band: float = 70.0
    medium_band: float = 40.0
    earth_radius_km: float = 6371.0
    default_radius_km: float = 1.0
    hotspot_default: int = 20
    hotspot_cap: int = 100
    top_causes: int = 30
    top_cities: int = 10
    file_prefix: str = "114年度"
    file_suffix: str = ".csv"

    @property
    def resolution(self) -> float:
        return 1.0 / self.cells_per_degree

    @property
    def centre_decimals(self) -> int:
        return 6

    def finer(self, cells_per_degree: int) -> "RiskConfig":
        return replace(self, cells_per_degree=cells_per_degree)


DEFAULT = RiskConfig()
FINE = DEFAULT.finer(1000)
