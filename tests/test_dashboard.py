"""Figures of any span of years come from small summaries, within the stated errors."""

from complaintlens.plans.common import scoped_of
from complaintlens.plans.dashboard import dashboard_report, period_overview


def test_spans_of_years(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = scoped_of(spark, d)[0].select("year", "category", "company", "has_narrative", "narrative_length").toPandas()
    got = period_overview(spark, d).collect()
    assert len({(r.category, r.first_year, r.last_year) for r in got}) == len(got) > 400
    for r in got[::7]:
        own = rows[rows.year.between(r.first_year, r.last_year) & ((rows.category == r.category) | (r.category is None))]
        lengths = own[own.has_narrative].narrative_length
        assert (r.total, r.narratives) == (len(own), len(lengths))
        assert abs(r.companies - own.company.nunique()) <= 0.05 * own.company.nunique()
        for q, value in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            if not len(lengths):
                assert value is None
                continue
            assert (lengths < value).sum() <= (q + 0.01) * len(lengths) and (lengths <= value).sum() >= (q - 0.01) * len(lengths)


def test_report_reads_the_export_once(spark, data_root):
    plan = dashboard_report(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
