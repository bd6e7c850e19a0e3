"""Clean-layer rules and series features on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketlake.operators.clean import clean_incidents, invalid_rows
from ticketlake.operators.series import calendar_features, series_features
from ticketlake.policy import SOURCE_COLUMNS, IncidentPolicy

SLA = {1: 14400, 2: 14400, 3: 43200, 4: 86400, 5: 345600}


def _raw(spark, rows):
    full = []
    for r in rows:
        base = {c: None for c in SOURCE_COLUMNS}
        base.update(r)
        full.append(tuple(base[c] for c in SOURCE_COLUMNS))
    schema = ", ".join(f"{c} string" for c in SOURCE_COLUMNS)
    return spark.createDataFrame(full, schema).withColumn("source_file", F.lit("f.parquet"))


# (id, priority, status, parent, kpi, breach, duration) -> eligible, divergent, sla, outlier
CASES = [
    ("E1", "2-Alta", "Encerrado", None, "SIM", "NAO", "144000", True, False, 14400, False),
    ("E2", "2-Alta", "Encerrado", None, "SIM", "SIM", "144001", True, False, 14400, True),
    ("E3", "3-Média", "Encerrado", None, "NAO", None, "999999", True, True, 43200, False),
    ("E4", "4-Baixa", "Encerrado", None, "SIM", "NAO", "60", False, True, 86400, False),
    ("E5", "1-Crítica", "Sem Intervenção", None, "NAO", None, "60", False, False, 14400, False),
    ("E6", "1-Crítica", "Encerrado", "E1", "NAO", None, "60", False, False, 14400, False),
    ("E7", "2-Alta", None, None, "SIM", "NAO", None, None, None, 14400, None),
    ("E8", "5-Muito Baixa", None, None, None, None, "60", False, None, 345600, False),
    ("E9", "urgent", "Encerrado", None, "SIM", "NAO", "12.0", None, None, None, None),
    ("E10", "2-Alta", "Encerrado", "nan", "NAO", None, "60", False, False, 14400, False),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [dict(incident_id=c[0], priority=c[1], status=c[2], parent_id=c[3], kpi_token=c[4],
                 breach_token=c[5], duration_s=c[6], opened_at="2024-01-01 10:00:00")
            for c in CASES]
    return {r["incident_id"]: r for r in clean_incidents(_raw(spark, rows), SLA).collect()}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_kpi_rules(cleaned, case):
    r = cleaned[case[0]]
    assert (r["kpi_eligible"], r["kpi_divergent"], r["sla_s"], r["duration_outlier"]) == case[7:]


def test_parsing_rules(spark):
    rows = [
        dict(incident_id="P1", priority=" 3 - Medium", opened_at="2024-02-03T04:05:06.000",
             duration_s="12.9", product=None, category="nan"),
        dict(incident_id="P2", priority="03-Medium", opened_at="03/02/2024 04:05",
             duration_s="nan"),
        dict(incident_id="P3", priority="Urgent", opened_at="2024-02-30 04:05:06", duration_s=""),
        dict(incident_id="P4", priority=None, opened_at=None, duration_s=" 7 "),
    ]
    got = {r["incident_id"]: r for r in clean_incidents(_raw(spark, rows), SLA).collect()}
    assert got["P1"]["priority_rank"] is None and got["P1"]["priority_label"] == "Medium"
    assert got["P1"]["opened_at"] == dt.datetime(2024, 2, 3, 4, 5, 6)
    assert got["P1"]["opened_date"] == dt.date(2024, 2, 3)
    assert got["P1"]["duration_s"] == 12
    assert got["P1"]["product"] == "NAO_CLASSIFICADO" and got["P1"]["category"] == "nan"
    assert got["P2"]["priority_rank"] == 0 and got["P2"]["sla_s"] is None
    assert got["P2"]["opened_at"] is None and got["P2"]["duration_s"] is None
    assert got["P3"]["priority_label"] == "" and got["P3"]["opened_at"] is None
    assert got["P4"]["priority_rank"] is None and got["P4"]["priority_label"] is None
    assert got["P4"]["duration_s"] == 7


def test_strict_mode_raises(spark):
    rows = [dict(incident_id="S1", priority="2-High", opened_at="not a time", duration_s="1")]
    with pytest.raises(Exception, match="malformed opened_at"):
        clean_incidents(_raw(spark, rows), SLA, IncidentPolicy(strict=True)).collect()


def test_quarantine_reasons_in_rule_order(spark):
    rows = [
        dict(incident_id="Q1", priority="Urgent", opened_at="x", closed_at="2024-01-01 00:00:00",
             duration_s="nan", kpi_token="Sim"),
        dict(incident_id="Q2", priority="2-High", opened_at="2024-01-01 00:00:00",
             duration_s="5", kpi_token="NAO"),
    ]
    got = {r["incident_id"]: r["reasons"] for r in invalid_rows(_raw(spark, rows)).collect()}
    assert got == {"Q1": ["priority", "opened_at", "duration_s", "kpi_token"]}


def test_series_example(spark):
    # One segment with 2, 1 and 3 incidents on days 1, 3 and 8 of nine.
    start = dt.date(2024, 1, 1)
    days = [1, 1, 3, 8, 8, 8]
    kpi = spark.createDataFrame([("S", start + dt.timedelta(d - 1)) for d in days],
                                "product string, opened_date date")
    policy = IncidentPolicy(calendar_start=start, calendar_end=start + dt.timedelta(8))
    rows = series_features(kpi, "product", policy).orderBy("opened_date").collect()
    assert [r["incidents"] for r in rows] == [2, 0, 1, 0, 0, 0, 0, 3, 0]
    assert [r["lag_1d"] for r in rows] == [None, 2, 0, 1, 0, 0, 0, 0, 3]
    assert [r["lag_7d"] for r in rows] == [None] * 7 + [2, 0]
    assert [r["avg_7d"] for r in rows] == [2.0, 1.0, 1.0, 0.75, 0.6, 0.5, 0.43, 0.57, 0.57]
    assert [r["target_7d"] for r in rows] == [3, 0] + [None] * 7


def test_series_keeps_segments_without_in_range_rows_and_null_segment(spark):
    start = dt.date(2024, 1, 1)
    kpi = spark.createDataFrame([("A", start), (None, start), ("OUT", dt.date(2023, 6, 1)),
                                 ("A", None)], "team string, opened_date date")
    policy = IncidentPolicy(calendar_start=start, calendar_end=start + dt.timedelta(2))
    rows = series_features(kpi, "team", policy).collect()
    by_team = {}
    for r in rows:
        by_team.setdefault(r["team"], []).append(r["incidents"])
    assert sorted(by_team, key=str) == sorted(["A", None, "OUT"], key=str)
    assert sum(by_team["A"]) == 1 and sum(by_team[None]) == 1 and sum(by_team["OUT"]) == 0
    assert all(len(v) == 3 for v in by_team.values())


def test_calendar_edges(spark):
    cal = {r["opened_date"]: r for r in calendar_features(
        spark, dt.date(2023, 1, 1), dt.date(2025, 12, 31)).collect()}
    first, last = cal[dt.date(2023, 1, 1)], cal[dt.date(2025, 12, 31)]
    assert (first["weekday"], first["weekday_name"], first["iso_week"], first["is_weekend"]) == \
        (1, "Sunday", 52, True)
    assert (last["year"], last["iso_week"]) == (2025, 1)
    with pytest.raises(ValueError):
        calendar_features(spark, dt.date(2024, 1, 2), dt.date(2024, 1, 1))
