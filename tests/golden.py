"""A 13-row hand-checked fixture covering the cleaning and scoring edge cases.

Rows are made up for the tests. An empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS = (
    "record_id,lat,lng,time_hhmmss,month,severity,casualties,party_seq,speed_limit,party_age,"
    "weather,road_type,cause,police_unit"
).split(",")

ROWS_TEXT = """\
1,25.0478,121.5170,083000,10,A1,死亡1;受傷4,1,50,35,雨,交岔路,speeding,臺北市政府警察局
2,25.0478,121.5170,083000,10,A1,死亡1;受傷4,2,50,61,雨,交岔路,speeding,臺北市政府警察局
3,25.0512,121.5210,120000,2,A2,死亡0;受傷2,1,40,22,晴,單路部分,distracted,臺北市政府警察局
4,25.0460,121.5190,235959,2,A2,死亡0;受傷3,1,,-1,晴,交岔路,distracted,臺北市政府警察局
5,25.0520,121.5120,060000,3,A1,死亡2;受傷2,1,50.7,48,陰,交岔路,speeding,新北市政府警察局
6,25.0478,121.5120,83000,,A2,不明,1,60,30,晴,單路部分,,國道公路警察局
7,25.025,121.5170,180000,12,A2,死亡0;受傷5,1,abc,19,雨,單路部分,distracted,新竹縣政府警察局
8,21.5,122.5,,,A2,死亡0;受傷1,1,30,,晴,單路部分,other,
9,24.1477,120.6736,055959,7,A3,,1,50,70,晴,單路部分,other,臺中市政府警察局
10,0,0,090000,1,A2,死亡0;受傷1,1,50,40,晴,交岔路,other,臺北市政府警察局
11,n/a,121.5170,090000,1,A2,死亡0;受傷1,1,50,40,晴,交岔路,other,臺北市政府警察局
12,25.0478,121.5170,090000,1,A2,死亡0;受傷1,01,50,40,晴,交岔路,other,臺北市政府警察局
13,26.5001,121.5170,090000,1,A2,死亡0;受傷1,1,50,40,晴,交岔路,other,臺北市政府警察局
"""


def golden_rows() -> list[tuple]:
    out = []
    for line in ROWS_TEXT.strip().splitlines():
        fields = [f if f != "" else None for f in line.split(",")]
        out.append((int(fields[0]), *fields[1:], "機車", None))
    return out


def golden_frame(spark: SparkSession) -> DataFrame:
    schema = ", ".join(
        ["record_id long"] + [f"{c} string" for c in COLUMNS[1:]] + ["party_type string", "location_text string"]
    )
    return spark.createDataFrame(golden_rows(), schema)


# (grid_lat, grid_lng) -> accidents, deaths, injuries, a1, a2, morning, afternoon, evening, night,
# rainy, intersection, sample_cause, avg_speed, raw, score, level, months
EXPECTED_GRID = {
    (25.05, 121.52): (3, 1, 9, 1, 2, 1, 1, 1, 0, 1, 2, "distracted", 45.0, 40, 100.0, "HIGH", "2,10"),
    (25.05, 121.51): (2, 2, 2, 1, 1, 1, 0, 0, 0, 0, 1, "speeding", 55.0, 28, 70.0, "HIGH", "3"),
    (25.03, 121.52): (1, 0, 5, 0, 1, 0, 0, 1, 0, 1, 0, "distracted", None, 16, 40.0, "MEDIUM", "12"),
    (21.5, 122.5): (1, 0, 1, 0, 1, 0, 0, 0, 0, 0, 0, "other", 30.0, 4, 10.0, "LOW", ""),
    (24.15, 120.67): (1, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, "other", 50.0, 1, 2.5, "LOW", "7"),
}

EXPECTED_CITY_STATS = [
    ("臺北市", 3, 1, 9, 45.0),
    ("新北市", 1, 2, 2, 50.0),
    ("新竹縣", 1, 0, 5, None),
    ("臺中市", 1, 0, 0, 50.0),
]
EXPECTED_HOURLY = [
    (None, 1, 0, 1), (5, 1, 0, 0), (6, 1, 2, 2), (8, 1, 1, 4), (12, 1, 0, 2), (18, 1, 0, 5), (23, 1, 0, 3), (83, 1, 0, 0)
]
EXPECTED_CAUSES = [("distracted", 3, 0), ("other", 2, 0), ("speeding", 2, 3), (None, 1, 0)]
EXPECTED_SUMMARY = (5, 8, 3, 17, 2, 5)
EXPECTED_DISTRIBUTION = (2, 1, 2, 44.5, 100.0)

# Probes at one point; radius -> cells, score, max, level, accidents, deaths, injuries.
PROBE_POINT = (25.0478, 121.5170)
EXPECTED_LOCATION = {
    None: (2, 85.0, 100.0, "HIGH", 5, 3, 11),
    2.0: (2, 85.0, 100.0, "HIGH", 5, 3, 11),
    2.1: (3, 70.0, 100.0, "HIGH", 6, 3, 16),
    0.3: (0, 0.0, None, "NO_DATA", 0, 0, 0),
    -1.0: (0, 0.0, None, "NO_DATA", 0, 0, 0),
}
