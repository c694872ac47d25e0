"""Worked examples of the sample data set, rebuilt as small tables."""

from bandwise.plans import gaps, trends
from tests.builders import DEC, JAN, tables

# Sample sector policy: (id, name, code, yellow, green, high green) as fractions.
SAMPLE_POLICY = [
    (1, "Construction", "C", 0.06, 0.10, 0.18),
    (2, "Manufacturing", "M", 0.05, 0.10, 0.18),
    (3, "Retail", "R", 0.20, 0.30, 0.40),
    (4, "Information Technology", "IT", 0.15, 0.20, 0.30),
    (5, "Healthcare", "H", 0.10, 0.15, 0.25),
    (6, "Logistics & Transport", "L", 0.08, 0.12, 0.20),
    (7, "Finance & Insurance", "F", 0.25, 0.35, 0.45),
]


def _companies(sector_of):
    return [(c, f"Co {c}", "City", s, "Large") for c, s in sector_of.items()]


def test_hire_gap_examples(spark):
    # company: (sector, total, national, stored band, percent, needed, gap)
    cases = {13: (1, 758, 48, "Yellow", 6.3, 76, 28), 1: (1, 1042, 85, "Yellow", 8.2, 105, 20),
             2: (2, 1169, 98, "Yellow", 8.4, 117, 19), 8: (5, 50, 3, "Red", 6.0, 8, 5)}
    rows = [(c, DEC, total, nat, band) for c, (_, total, nat, band, *_) in cases.items()]
    t = tables(spark, rows, _companies({c: v[0] for c, v in cases.items()}), SAMPLE_POLICY)
    got = {r.company_id: (r.current_pct, r.national_needed, r.hire_gap) for r in gaps.hire_gap(t).collect()}
    assert got == {c: (v[4], v[5], v[6]) for c, v in cases.items()}
    ordered = [r.company_id for r in gaps.hire_gap(t).collect()]
    assert ordered == [13, 1, 2, 8]          # largest gap first


def test_band_movement_examples(spark):
    # company: (sector, start national, start band, end national, end band, movement), 1000 staff
    cases = {6: (4, 250, "Green", 615, "Platinum", "Improved"),
             7: (5, 227, "Green", 284, "High Green", "Improved"),
             16: (4, 224, "Green", 308, "High Green", "Improved"),
             17: (5, 199, "Green", 302, "High Green", "Improved"),
             1: (1, 116, "Green", 82, "Yellow", "Declined"),
             3: (3, 391, "Green", 284, "Yellow", "Declined"),
             8: (5, 95, "Red", 60, "Red", "Unchanged")}
    rows = [(c, JAN, 1000, a, ab) for c, (_, a, ab, *_) in cases.items()]
    rows += [(c, DEC, 1000, b, bb) for c, (_, _, _, b, bb, _) in cases.items()]
    t = tables(spark, rows, _companies({c: v[0] for c, v in cases.items()}), SAMPLE_POLICY)
    got = {r.company_id: (r.start_pct, r.end_pct, r.movement) for r in trends.band_movement(t).collect()}
    assert got == {c: (a / 10, b / 10, m) for c, (_, a, _, b, _, m) in cases.items()}
    # The stored bands are the ones the rule gives.
    from bandwise.plans import grading
    rule = {(r.company_id, r.snapshot_month): r.rule_band for r in grading.classify_band(t).collect()}
    for c, (_, _, ab, _, bb, _) in cases.items():
        assert (rule[(c, JAN)], rule[(c, DEC)]) == (ab, bb)
    counts = {}
    for r in trends.band_movement(t).collect():
        counts[r.movement] = counts.get(r.movement, 0) + 1
    assert counts == {"Improved": 4, "Declined": 2, "Unchanged": 1}
