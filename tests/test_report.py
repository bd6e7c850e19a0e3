"""The exploration report agrees with the individual audit jobs."""

import pytest

from ticketlake.plans import explore


@pytest.fixture(scope="module")
def report(spark, odd):
    return {(r["report"], r["item"]): r["value"]
            for r in explore.explore_bronze_report(spark, odd).collect()}


def test_missing_percentages(spark, odd, report):
    for r in explore.null_profile(spark, odd).collect():
        assert report[("missing_pct", r["column_name"])] == pytest.approx(r["missing_pct"])


def test_counts_match_single_reports(spark, odd, report):
    audit = explore.kpi_rule_audit(spark, odd).first()
    dur = explore.duration_reconciliation(spark, odd).first()
    dup = explore.duplicate_incident_keys(spark, odd).first()
    cov = explore.opening_time_coverage(spark, odd).first()
    outliers = sum(r["outliers"] for r in explore.outlier_breakdown(spark, odd).collect())
    assert report[("rule_audit", "flagged_ineligible")] == audit["flagged_ineligible"]
    assert report[("rule_audit", "eligible_unflagged")] == audit["eligible_unflagged"]
    assert report[("duration", "mismatched")] == dur["mismatched"]
    assert report[("duration", "compared")] == dur["compared"]
    assert report[("duration", "outliers")] == outliers
    assert report[("keys", "duplicate_keys")] == dup["duplicate_keys"]
    assert report[("keys", "surplus_rows")] == dup["surplus_rows"]
    assert report[("coverage", "unparsed_opened_at")] == cov["unparsed_rows"]
    assert report[("volume", "rows")] == cov["parsed_rows"] + cov["unparsed_rows"]


def test_cardinalities(spark, odd, report):
    for r in explore.cardinality_profile(spark, odd).collect():
        assert report[("cardinality", r["column_name"])] == r["distinct_values"]
