"""Per-patient and per-year usage reports on made-up scored instances."""

import datetime as dt

from mentionflow.operators.reports import patient_usage_summary, usage_by_year

NOTES = "doc_id bigint, patient_id bigint, reference_ts timestamp"
SCORED = "doc_id bigint, sent_idx int, prediction string"


def test_usage_reports(spark):
    # made-up notes and predictions
    notes = spark.createDataFrame([(1, 10, dt.datetime(2019, 5, 1)), (2, 10, dt.datetime(2021, 3, 1)),
                                   (3, 11, dt.datetime(2021, 7, 1))], NOTES)
    scored = spark.createDataFrame([(1, 0, "active-user"), (2, 4, "former-user"), (2, 1, "active-user"),
                                    (3, 2, "non-user")], SCORED)
    by_patient = {r.patient_id: r for r in patient_usage_summary(scored, notes).collect()}
    assert by_patient[10].latest_status == "former-user" and by_patient[10].latest_doc_id == 2
    assert (by_patient[10].n_scored, by_patient[10].n_active_user, by_patient[10].n_former_user) == (3, 2, 1)
    assert by_patient[11].latest_status == "non-user" and by_patient[11].n_non_user == 1
    got = {(r.year, r.prediction): (r.n_instances, r.n_notes, r.n_patients) for r in usage_by_year(scored, notes).collect()}
    assert got == {(2019, "active-user"): (1, 1, 1), (2021, "former-user"): (1, 1, 1),
                   (2021, "active-user"): (1, 1, 1), (2021, "non-user"): (1, 1, 1)}
