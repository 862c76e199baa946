"""Query tests on small synthetic inputs, with results computed by hand from each definition."""

from datetime import date, timedelta

import pytest
from pytest import approx

from carefold.functions.dates import utc
from carefold.integrity import checks
from carefold.jobs import deletes, exports, inserts
from carefold.jobs import patients as patient_jobs
from carefold.plans import (
    agenda,
    care_teams,
    directory,
    documents,
    lab_results,
    messaging,
    networks,
    patients,
)
from tests.building import request, write_extracts
from tests.clinic import CLINIC, MONDAY

SENT = utc(2025, 3, 1)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a helper that queries the clinic with extract overrides and returns sorted rows."""

    def run_query(query, **extracts):
        source = write_extracts(tmp_path_factory.mktemp("case"), CLINIC | extracts)
        rows = (
            tuple(row.values()) for row in query(spark, source).toArrow().to_pylist()
        )
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query


def day(day_of_month):
    """Return the given day of March 2025. March 1 is a Saturday."""
    return (
        None if day_of_month is None else date(2025, 3, 1) + timedelta(day_of_month - 1)
    )


def at(offset_minutes):
    return (
        None if offset_minutes is None else MONDAY + timedelta(minutes=offset_minutes)
    )


def with_row_numbers(*rows):
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]


def member(patient_id, practitioner_id, first=1, last=None, condition=None):
    return patient_id, practitioner_id, condition, "SUIVI", day(first), day(last)


def result(patient_id, result_day, code="FER", laboratory=None, sampled=None):
    return patient_id, 1, laboratory, code, day(sampled), day(result_day)


def visit(start, end, patient_ids=None, practitioner_ids=None, facility=1):
    return (
        facility,
        "VISITE",
        at(start),
        at(end),
        None,
        None,
        patient_ids,
        practitioner_ids,
    )


def make_message(role, minute, sender_id=None, recipients=(), thread=1):
    recipient_rows = [
        ("professionnel", recipient_id, None, False) for recipient_id in recipients
    ]
    return thread, role, sender_id, None, "", at(minute), None, recipient_rows


def test_open_posts_excludes_posts_with_future_end_date(run):
    posts = with_row_numbers(
        (1, 1, "VAC"),
        (1, 1, "VAC", day(1), date(2999, 1, 1)),
        (9, 1, "VAC"),
        (1, 1, "vac"),
    )
    assert run(directory.open_posts, situation_exercice=posts) == [
        (1, 1, "Arnavel", "Odile", 1, "Maison des Tilleuls", "Vacation", None)
    ]


def test_monthly_staffing_counts_inclusive_days_within_period(run):
    posts = with_row_numbers(
        (1, 1, "VAC", date(2024, 1, 31), date(2024, 3, 1)),
        (None, 1, "VAC", date(2024, 2, 29), date(2024, 2, 29)),
        (2, 1, "VAC", date(2024, 2, 9), date(2024, 2, 8)),
        (2, 2, "VAC", date(2025, 12, 30), None),
    )
    assert run(directory.monthly_staffing, situation_exercice=posts) == [
        (1, date(2024, 1, 1), 1, 1, 1),
        (1, date(2024, 2, 1), 2, 1, 30),
        (1, date(2024, 3, 1), 1, 1, 1),
        (2, date(2025, 12, 1), 1, 1, 2),
    ]


def test_patient_with_only_ended_memberships_has_no_care_team(run):
    assert run(
        care_teams.patients_without_care_team,
        patient=with_row_numbers(*[(None, name, "x") for name in "ABCD"]),
        analyse_resultat=with_row_numbers(
            *(result(patient_id, 1) for patient_id in (1, 2, 2, 3, None))
        ),
        cercle_de_soin=with_row_numbers(
            member(1, 1), member(2, 1, last=9), member(None, 1)
        ),
    ) == [(2, "B", "x", True), (3, "C", "x", False)]


def test_care_team_membership_includes_start_and_end_dates(run):
    rows = run(
        care_teams.care_team_at_result,
        analyse_resultat=with_row_numbers(
            *(result(1, result_day) for result_day in (1, 2, 4, 5, None))
        )
        * 2,
        cercle_de_soin=with_row_numbers(
            member(1, 1, 2, 4), member(1, None, 5), member(1, 2, None, 9)
        ),
    )
    assert [(row[0], row[1], row[-1]) for row in rows] == [
        (2, 1, True),
        (3, 1, True),
        (4, 2, False),
    ]


def test_caseloads_with_ties_zeros_and_uneven_quartiles(run):
    caseloads = {1: 3, 2: 1, 3: 1, 6: 2, 7: 5}
    extracts = {
        "professionnel": with_row_numbers(
            *(("", "", "", code) for code in [*"AAAAAB", None])
        ),
        "cercle_de_soin": with_row_numbers(
            *(
                member(patient_id, practitioner_id)
                for practitioner_id, size in caseloads.items()
                for patient_id in range(size)
            ),
            *(member(0, 2), member(0, 4, last=9), member(None, 5)),
        ),
    }
    assert run(care_teams.above_average_caseloads, **extracts) == [(1, "A", 3, 1.0)]
    assert run(care_teams.caseload_ranking, **extracts) == [
        (1, "A", 3, 1, 1, 1, 1, 0.0, 0.2),
        (2, "A", 1, 2, 2, 2, 1, 0.25, 0.6),
        (3, "A", 1, 3, 2, 2, 2, 0.25, 0.6),
        (4, "A", 0, 4, 4, 3, 3, 0.75, 1.0),
        (5, "A", 0, 5, 4, 3, 4, 0.75, 1.0),
        (6, "B", 2, 1, 1, 1, 1, 0.0, 1.0),
    ]


def test_coverage_merges_overlapping_and_adjacent_intervals(run):
    intervals = [(1, 5), (2, 3), (6, 6), (8, None), (20, 21), (7, 6)]
    memberships = with_row_numbers(*(member(1, 1, *interval) for interval in intervals))
    assert run(care_teams.care_coverage_periods, cercle_de_soin=memberships) == [
        (1, day(1), day(6), 3, None),
        (1, day(8), None, 2, 1),
    ]


def test_results_and_documents_are_compared_as_multisets_by_utc_year(run):
    new_year = utc(2025, 1, 1)
    document_times = [
        (1, new_year),
        (1, new_year),
        (2, new_year - timedelta(microseconds=1)),
        (None, new_year),
    ]
    extracts = {
        "analyse_resultat": with_row_numbers(
            *(result(patient_id, 1) for patient_id in (1, 1, 1, 2, None))
        )
        * 2,
        "document_medical": with_row_numbers(
            *((patient_id, *[None] * 5, ts) for patient_id, ts in document_times)
        ),
    }
    assert run(patients.patients_with_results_and_documents, **extracts) == [
        (1, 2025, 2)
    ]
    assert run(patients.patients_with_undocumented_results, **extracts) == [
        (1, 2025, 1, False),
        (2, 2025, 1, True),
    ]


def test_normalises_patient_identities(run):
    patient_rows = with_row_numbers(
        ("1 23.456789012345", " d’Été  x-y ", "ÉLO"), ("a12", " ", None), ("", "-a", "")
    )
    assert run(patients.normalise_patient_identity, patient=patient_rows) == [
        (1, "D'ÉTÉ X-Y", "élo", "D'ÉTÉ X", "123456789012345", True, "***********2345"),
        (2, None, None, None, "12", False, "*************12"),
        (3, "-A", None, "", None, False, None),
    ]


def test_back_to_back_appointments_do_not_overlap(run):
    appointments = with_row_numbers(
        *(visit(0, 30, [1, 1], [1]), visit(30, 60, [1]), visit(20, 40, [1, None])),
        *(visit(25, 25, [1]), visit(0, 30, None, [1], facility=None)),
    )
    assert run(agenda.overlapping_appointments, rendez_vous=appointments) == [
        ("patient", 1, 1, 3, at(20), at(30)),
        ("patient", 1, 2, 3, at(30), at(40)),
        ("professionnel", 1, 1, 5, at(0), at(30)),
    ]
    assert run(agenda.facility_peak_occupancy, rendez_vous=appointments) == [
        (1, 3, 2, at(20))
    ]


def test_appointment_load_rounds_minutes_up_and_includes_null_facility(run):
    appointments = [
        *[visit(0, 0.5, [None], facility=None)] * 5,
        *[visit(0, 16, [1], facility=None)] * 5,
    ]
    appointments += [*[visit(0, 5)] * 9, visit(5, 5)]
    assert run(
        agenda.facility_appointment_load, rendez_vous=with_row_numbers(*appointments)
    ) == [(None, 10, 5, 85, 1, 16, 8.5, approx(4))]


def test_daily_trend_distinguishes_range_and_row_window_frames(run):
    appointments = with_row_numbers(
        *(visit(24 * 60 * offset, None) for offset in (0, 0, 6, 7, 20))
    )
    assert run(agenda.facility_daily_trend, rendez_vous=appointments) == [
        (1, day(3), 2, 2, 2, 2.0),
        (1, day(9), 1, 3, 3, 1.5),
        (1, day(10), 1, 4, 2, approx(4 / 3)),
        (1, day(23), 1, 5, 1, 1.0),
    ]


def test_document_author_falls_back_from_practitioner_to_facility(run):
    document_rows = with_row_numbers(
        (1, 1, 1, "", "a/b", " "),
        (1, 9, 2, "", "a/b/c.pdf", ""),
        (1, None, 3, "", "plain"),
    )
    assert run(documents.document_authors, document_medical=document_rows) == [
        (1, "professionnel", "Odile Arnavel", " "),
        (2, "structure", "Laboratoire du Pont", "c.pdf"),
        (3, "inconnu", None, "plain"),
    ]


def test_latest_results_break_ties_by_id(run):
    results = (
        with_row_numbers(
            result(1, 3),
            result(1, 1),
            result(1, 1),
            result(1, None),
            result(2, None, "B"),
        )
        * 2
    )
    appointments = with_row_numbers(visit(0, 5, [1, 2, 1, None]), visit(None, 5, [1]))
    assert run(
        lab_results.latest_result_before_appointment,
        analyse_resultat=results,
        rendez_vous=appointments,
    ) == [(1, 1, 3, "FER", day(1), 2), (1, 2, None, None, None, None)]
    assert run(lab_results.latest_result_per_analysis, analyse_resultat=results) == [
        (1, "FER", 1, day(3), None, None),
        (2, "B", 5, None, None, None),
    ]
    assert run(lab_results.result_intervals, analyse_resultat=results) == [
        (1, 1, "FER", day(3), 3, 2, None, day(1), day(3), 3),
        (2, 1, "FER", day(1), 1, None, 0, day(1), day(3), 3),
        (3, 1, "FER", day(1), 2, 0, 2, day(1), day(3), 3),
    ]


def test_turnaround_interpolates_percentiles_and_counts_negative_delays(run):
    results = [result(1, 5 + delay, laboratory=2, sampled=5) for delay in (-1, 1, 3, 9)]
    results += [result(1, 7, sampled=5), result(1, 7, laboratory=2)]
    assert run(
        lab_results.lab_turnaround, analyse_resultat=with_row_numbers(*results) * 2
    ) == [
        (None, 1, 0, 2.0, None, 2.0, 2.0),
        (2, 4, 1, 3.0, approx((56 / 3) ** 0.5), 2.0, approx(7.2)),
    ]


def test_age_bands_handle_leap_day_birthdays_and_ages_over_ninety(run):
    birth_dates = [date(2004, 2, 29), date(1900, 1, 1), date(2030, 1, 1)]
    result_dates = [
        (1, date(2014, 2, 28)),
        (1, date(2014, 3, 1)),
        (2, day(1)),
        (2, day(3)),
        (3, day(3)),
    ]
    assert run(
        lab_results.results_by_age_band,
        patient=with_row_numbers(
            *((None, "", "", birth_date) for birth_date in birth_dates)
        ),
        analyse_resultat=with_row_numbers(
            *((patient_id, *[None] * 4, dt) for patient_id, dt in result_dates)
        ),
    ) == [
        (date(2014, 2, 1), 0, 1, 1, 0),
        (date(2014, 3, 1), 10, 1, 1, 1),
        (day(1), None, 1, 1, 0),
        (day(1), 90, 2, 1, 1),
    ]


def test_alert_payload_fields_preserve_json_types(run):
    payloads = ['{"a": 1, "\\u0061": "2", "b": {"c": 1}, "d": null}', '{"a": 1', "[1]"]
    alerts = (
        with_row_numbers(*((None, None, None, payload) for payload in payloads)) * 2
    )
    assert run(messaging.alert_payload_members, alerte=alerts) == [
        (1, "a", "string", "2"),
        (1, "b", "object", None),
        (1, "d", "null", None),
    ]


def test_replies_are_ordered_by_timestamp_then_id(run):
    messages = with_row_numbers(
        *(
            make_message("professionnel", 0, 7),
            make_message("patient", 0),
            make_message("secretaire", 1),
            make_message("patient", 2),
        ),
        *(
            make_message("professionnel", 2, 8),
            make_message("patient", 2),
            make_message("professionnel", 9, thread=2),
        ),
    )
    assert run(messaging.thread_reply_times, msg_message=messages) == [
        (2, 1, 5, 8, 120),
        (4, 1, 5, 8, 0),
        (6, 1, None, None, None),
    ]


def test_ended_memberships_count_for_shared_patients_but_not_care_networks(run):
    pairs = [(1, 1), (1, 1), (1, 2), (2, 2), (2, 3), (4, 4)]
    memberships = with_row_numbers(
        *(member(*pair) for pair in pairs), member(4, 1, last=2)
    )
    assert run(networks.shared_patient_pairs, cercle_de_soin=memberships) == [
        (1, 2, 1, approx(1 / 3)),
        (1, 4, 1, 0.5),
        (2, 3, 1, 0.5),
    ]
    assert run(networks.care_networks, cercle_de_soin=memberships) == [
        *((practitioner_id, 1, 3, 2) for practitioner_id in (1, 2, 3)),
        (4, 4, 1, 1),
    ]


def test_duplicate_patients_cluster_transitively_and_merge_into_oldest_record(run):
    patient_rows = with_row_numbers(
        ("1" * 15, "A", "x", day(1)),
        ("1 " * 15, "É", "y", day(2)),
        (None, " é", "Y", day(2)),
        ("1" * 14, "e", "y", day(2)),
    )
    assert run(networks.duplicate_patient_clusters, patient=patient_rows) == [
        *((patient_id, 1, 3) for patient_id in (1, 2, 3)),
        (4, 4, 1),
    ]
    assert run(
        patient_jobs.merge_duplicate_patients,
        patient=patient_rows,
        cercle_de_soin=with_row_numbers(
            member(2, 1, condition=1), member(1, 1, condition=1), member(3, 1)
        ),
        rendez_vous=with_row_numbers(visit(0, 5, [3, 4, 2])),
    ) == [
        ("cercle_de_soin", 1, 0, 2, 1, "dropped"),
        ("cercle_de_soin", 3, 0, 3, 1, "moved"),
        ("patient", 2, 0, 2, 1, "merged"),
        ("patient", 3, 0, 3, 1, "merged"),
        ("rdv_patient", 1, 1, 3, 1, "moved"),
        ("rdv_patient", 1, 3, 2, 1, "dropped"),
    ]


def test_contact_hops_break_distance_ties_by_lowest_source_id(run):
    assert run(
        networks.contact_hops,
        nomenclature=[(1, "pathologie", "AF-003", "")],
        cercle_de_soin=with_row_numbers(
            member(2, 1, condition=1), member(1, 1, last=2, condition=1)
        ),
        rendez_vous=with_row_numbers(
            *(visit(0, 0, ids) for ids in ([2, 3], [3, 1], [3, 4, None], [5, None]))
        ),
    ) == [(1, 0, 1), (2, 0, 2), (3, 1, 1), (4, 2, 1)]


def test_centrality_after_one_pagerank_iteration(run):
    def run_one_iteration(spark, source):
        return networks.practitioner_centrality(spark, source, iterations=1)

    messages = with_row_numbers(
        make_message("", 0, 1, [2, 2, 3, 1]), make_message("", 0, 1, [2])
    )
    # The two dangling nodes' rank (2/3) is redistributed evenly; the sender's 1/3 is split 2:1.
    assert run(run_one_iteration, msg_message=messages) == [
        (node_id, approx(0.05 + 0.85 * ninths / 9))
        for node_id, ninths in ((1, 2), (2, 4), (3, 3))
    ]


def test_value_set_check_requires_exact_code_match(run):
    practitioners = with_row_numbers(
        *(("r", "", "", code) for code in ("GEN", "gen", "OSTEO", None))
    )
    rows = run(checks.check_value_set, professionnel=practitioners)
    assert [row[-1] for row in rows] == [True, False, False, False]


def test_insert_appointments_drops_unmatched_participants(run):
    def make_request(request_id, **fields):
        return request(
            request_id, "insert", "rendez_vous", type_rdv_code="VISITE", **fields
        )

    ins_numbers = [
        "000000000000002",
        "nobody",
        None,
        "000000000000001",
        "000000000000002",
    ]
    feed = [
        make_request(1, structure_nom="nowhere"),
        make_request(2, patients=ins_numbers),
    ]
    start = SENT + timedelta(days=1)
    assert run(inserts.insert_appointments, arrivage=feed) == [
        (
            2,
            None,
            2,
            "VISITE",
            start,
            start + timedelta(minutes=30),
            None,
            None,
            "1,2",
            "",
        )
    ]


def test_defaults_apply_only_to_omitted_fields(run):
    time_fields = [{}, {"created_at": None}, {"created_at": "2024-02-29T00:00:00Z"}]
    letter = {"type_document_code": "LETTRE", "uri": "u"}
    feed = [
        request(n, "insert", "document", **letter, **fields)
        for n, fields in enumerate(time_fields)
    ]
    assert run(inserts.insert_documents, arrivage=feed * 2) == [
        (0, None, None, 2, "LETTRE", "u", None, SENT),
        (2, None, None, 3, "LETTRE", "u", None, utc(2024, 2, 29)),
    ]
    alert_fields = [
        {"patient": 'É"'},
        {"lu": None},
        {"lu": True, "rpps": "00000000002"},
    ]
    feed = [
        request(n, "insert", "alerte", type_code="ANALYSE_RESULTAT", **fields)
        for n, fields in enumerate(alert_fields)
    ]
    assert run(inserts.insert_alerts, arrivage=feed) == [
        (
            0,
            None,
            2,
            "ANALYSE_RESULTAT",
            '{"analyse":null,"patient":"É\\""}',
            SENT,
            False,
        ),
        (2, 2, 3, "ANALYSE_RESULTAT", '{"analyse":null,"patient":null}', SENT, True),
    ]


def test_result_export_preserves_null_fields(run):
    expected_json = (
        '{"id":1,"patient_id":1,"prescripteur_id":1,"laboratoire_id":null,'
        '"type_analyse_code":"FER","date_prelevement":null,"date_resultat":"2025-03-05",'
        '"fichier_uri":"a/b","resume_texte":"é\\n"}'
    )
    results = with_row_numbers((*result(1, 5), "a/b", "é\n")) * 2
    assert run(exports.export_results_json, analyse_resultat=results) == [
        (1, expected_json)
    ]


def test_delete_feed_cascades_and_nullifies_foreign_keys(run):
    feed = [
        request(1, "delete", "structure", structure_nom="Laboratoire du Pont"),
        request(2, "delete", "entite_juridique", siret="00000000000001"),
        request(3, "delete", "patient", ins="nobody"),
    ]
    assert run(deletes.apply_delete_feed, arrivage=feed) == [
        ("analyse_resultat", 1, 0, "cleared"),
        ("entite_juridique", 3, 0, "deleted"),
        ("situation_exercice", 2, 0, "deleted"),
        ("structure", 1, 0, "cleared"),
        ("structure", 2, 0, "deleted"),
    ]


def test_delete_participants_retains_practitioners_through_post_end_date(run):
    posts = with_row_numbers(
        (1, 1, "", None, day(3)), (2, 1, "", None, day(1)), (2, 1, "", None, None)
    )
    assert run(
        deletes.delete_participants,
        situation_exercice=posts,
        rendez_vous=with_row_numbers(
            visit(1439, None, [], [1]), visit(1440, None, [1], [1, 2, None, 1])
        ),
        msg_message=with_row_numbers(
            make_message("", 1440, recipients=[3, 1]),
            make_message("", None, recipients=[1]),
        ),
    ) == [
        ("message_destinataire", 1, 2, 1),
        *(("rdv_professionnel", 2, pos, 1) for pos in (1, 4)),
    ]
