"""Validate sketches against exact results and predictions against held-out labels."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pytest

from carefold import Database
from carefold.functions.dates import utc
from carefold.learning import linkage, predictions
from carefold.learning.linkage import link_similar_patients
from carefold.plans import sketches
from carefold.plans.lookups_sql import codes
from tests.building import make_dataframe, write_extracts
from tests.clinic import CLINIC
from tests.comparison import connect_duckdb, collect_sorted_rows

CUTOFF = "'2025-07-01'"


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Write far more patients than a sketch holds, some straddling the heavy-hitter threshold."""
    input_dir = tmp_path_factory.mktemp("crowded")
    hot_keys_sql = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 498 = 1 THEN -2 WHEN id % 1101 = 2 THEN -3"
    spark.range(0, 400_000, numPartitions=8).selectExpr(
        "id",
        f"{hot_keys_sql} ELSE id END AS patient_id",
        "id % 2 AS laboratoire_id",
        "make_date(2020 + id % 5, 1, 1) AS date_resultat",
    ).write.parquet(str(input_dir / "analyse_resultat.parquet"))
    return input_dir


def index_by_key(rows):
    return {row[:-1]: row[-1] for row in rows}


def fetch_sql_rows(input_dir, sql):
    return connect_duckdb(input_dir).sql(sql).fetchall()


@pytest.mark.parametrize("extracts", ["sample", "awkward", "empty", "crowded"])
def test_distinct_patients_are_estimated_within_five_percent(spark, request, extracts):
    input_dir = request.getfixturevalue(extracts)
    exact_counts = fetch_sql_rows(
        input_dir,
        """SELECT laboratoire_id, coalesce(y::VARCHAR, 'all'), count(DISTINCT patient_id)
           FROM (SELECT *, year(date_resultat) AS y FROM analyse_resultat)
           WHERE laboratoire_id IS NOT NULL AND patient_id IS NOT NULL AND y IS NOT NULL
           GROUP BY laboratoire_id, ROLLUP (y)""",
    )
    estimates = collect_sorted_rows(sketches.approx_patients_per_lab(spark, input_dir))
    assert index_by_key(estimates) == pytest.approx(
        index_by_key(exact_counts), rel=0.05, abs=2
    )


@pytest.mark.parametrize("extracts", ["sample", "awkward", "empty", "crowded"])
def test_finds_all_heavy_hitters_and_excludes_infrequent_sources(
    spark, request, extracts
):
    input_dir = request.getfixturevalue(extracts)
    lab_results = (
        connect_duckdb(input_dir).sql("FROM analyse_resultat").to_arrow_table()
    )
    exact_counts = Counter(
        (kind, actor_id)
        for kind in sketches.ACTOR_KINDS
        if f"{kind}_id" in lab_results.column_names
        for actor_id in lab_results[f"{kind}_id"].drop_null().to_pylist()
    )
    estimates = index_by_key(
        collect_sorted_rows(sketches.approx_busiest_sources(spark, input_dir))
    )
    assert estimates.keys() >= {
        actor for actor, n in exact_counts.items() if n >= 0.002 * len(lab_results)
    }
    for actor, estimate in estimates.items():
        assert exact_counts[actor] >= 0.001 * len(lab_results)
        assert abs(estimate - exact_counts[actor]) <= max(1, 0.0005 * len(lab_results))


def test_duration_quantiles_are_within_rank_error_tolerance(spark, folder):
    durations_by_type = dict(
        fetch_sql_rows(
            folder,
            """SELECT type_rdv_code,
                      list((epoch_us(date_heure_fin) - epoch_us(date_heure_debut)) // 1000000)
               FROM rendez_vous WHERE date_heure_fin > date_heure_debut GROUP BY 1""",
        )
    )
    estimates = collect_sorted_rows(sketches.approx_appointment_lengths(spark, folder))
    assert {code: n for code, n, *_ in estimates} == {
        c: len(durations) for c, durations in durations_by_type.items()
    }
    for code, _, *quantiles in estimates:
        seconds = np.array(durations_by_type[code])
        for p, estimate in zip([0.5, 0.9, 0.99], quantiles):
            assert estimate in seconds
            assert (
                (seconds < estimate).mean() - 0.005
                <= p
                <= (seconds <= estimate).mean() + 0.005
            )


def test_predicts_known_type_for_every_non_training_document(spark, folder):
    training_filter = (
        f"created_at < {CUTOFF} AND type_document_code IN {codes('tre_type_doc')}"
    )
    titled_docs_sql = "FROM document_medical WHERE titre IS NOT NULL"
    predicted = collect_sorted_rows(predictions.learn_document_type(spark, folder))
    expected_ids = fetch_sql_rows(
        folder,
        f"SELECT id {titled_docs_sql} AND ({training_filter}) IS NOT TRUE ORDER BY id",
    )
    assert [(doc_id,) for doc_id, _ in predicted] == expected_ids
    training_labels = fetch_sql_rows(
        folder, f"SELECT type_document_code {titled_docs_sql} AND {training_filter}"
    )
    assert {(code,) for _, code in predicted} <= set(training_labels)


def test_document_classifier_beats_majority_baseline_on_held_out_rows(spark, sample):
    known_type_filter = f"WHERE type_document_code IN {codes('tre_type_doc')}"
    labels = dict(
        fetch_sql_rows(
            sample,
            f"SELECT id, type_document_code FROM document_medical {known_type_filter}",
        )
    )
    predicted = dict(
        collect_sorted_rows(predictions.learn_document_type(spark, sample))
    )
    held_out_ids = predicted.keys() & labels.keys()
    n_correct = sum(predicted[doc_id] == labels[doc_id] for doc_id in held_out_ids)
    n_majority = max(Counter(labels[doc_id] for doc_id in held_out_ids).values())
    assert (
        len(held_out_ids) > 300 and (n_correct - n_majority) / len(held_out_ids) > 0.3
    )


@pytest.mark.parametrize(
    "examples, expected",
    [
        ({}, [None] * 3),
        ({"LETTRE": "mot"}, ["LETTRE"] * 3),
        ({"LETTRE": "mot", "SCAN": "écho"}, ["SCAN", "SCAN", "LETTRE"]),
    ],
)
def test_document_classifier_ignores_case_of_title(spark, tmp_path, examples, expected):
    def make_document(doc_id, code, title, year):
        return doc_id, None, None, None, code, "uri", title, utc(year, 1, 1)

    documents = [
        make_document(n, code, title, 2024)
        for n, (code, title) in enumerate(examples.items())
    ]
    documents += [
        make_document(5 + n, "LETTRE", t, 2026)
        for n, t in enumerate(["Écho", "ÉCHO", "MOT"])
    ]
    code_rows = [*CLINIC["nomenclature"], (99, "tre_type_doc", "SCAN", "Imagerie")]
    write_extracts(tmp_path, {"nomenclature": code_rows, "document_medical": documents})
    predicted = collect_sorted_rows(predictions.learn_document_type(spark, tmp_path))
    assert [code for _, code in predicted] == expected


def test_each_sample_and_alert_since_cutoff_gets_one_valid_prediction(spark, folder):
    predicted_days = collect_sorted_rows(
        predictions.learn_lab_turnaround(spark, folder)
    )
    samples_sql = (
        f"SELECT DISTINCT id FROM analyse_resultat WHERE date_prelevement >= {CUTOFF}"
    )
    assert [(sample_id,) for sample_id, _ in predicted_days] == sorted(
        fetch_sql_rows(folder, samples_sql)
    )
    assert all(0 <= days < float("inf") for _, days in predicted_days)

    scores = collect_sorted_rows(predictions.learn_unread_alerts(spark, folder))
    alerts_sql = f"SELECT DISTINCT id FROM alerte WHERE created_at >= {CUTOFF}"
    assert [(alert_id,) for alert_id, _ in scores] == sorted(
        fetch_sql_rows(folder, alerts_sql)
    )
    assert all(0 <= score <= 1 for _, score in scores)


def test_turnaround_model_beats_median_baseline_on_held_out_rows(spark, sample):
    turnaround_sql = "(SELECT *, date_resultat - date_prelevement AS d FROM analyse_resultat) WHERE d >= 0"
    labels = dict(
        fetch_sql_rows(
            sample,
            f"SELECT id, d FROM {turnaround_sql} AND date_prelevement >= {CUTOFF}",
        )
    )
    [(median,)] = fetch_sql_rows(
        sample, f"SELECT median(d) FROM {turnaround_sql} AND date_resultat < {CUTOFF}"
    )
    predicted = dict(
        collect_sorted_rows(predictions.learn_lab_turnaround(spark, sample))
    )
    total_abs_error = sum(
        abs(predicted[sample_id] - days) for sample_id, days in labels.items()
    )
    assert len(labels) > 500 and total_abs_error < 0.75 * sum(
        abs(median - days) for days in labels.values()
    )


def test_unread_alert_model_exceeds_auc_threshold_on_held_out_rows(spark, sample):
    scores = dict(collect_sorted_rows(predictions.learn_unread_alerts(spark, sample)))
    labels = fetch_sql_rows(
        sample, f"SELECT DISTINCT id, lu FROM alerte WHERE created_at >= {CUTOFF}"
    )
    unread_scores, read_scores = (
        [scores[alert_id] for alert_id, is_read in labels if is_read is label]
        for label in (False, True)
    )
    assert (np.sign(np.subtract.outer(unread_scores, read_scores)).mean() + 1) / 2 > 0.7


def test_linkage_finds_injected_duplicates_and_ignores_placeholders(spark, tmp_path):
    # Synthetic patients. A third share a placeholder birth date and national health ID.
    rng = random.Random(7)

    def make_name(length):
        return "".join(rng.choices("abcdefghilmnoprstuvé", k=length))

    given_names = [make_name(6) for _ in range(400)]
    patients = [
        {
            "id": n,
            "ins": f"{rng.randrange(10**15):015}" if n % 3 else "0" * 15,
            "nom": make_name(8),
            "prenom": rng.choice(given_names),
            "date_naissance": date(1900, 1, 1)
            + timedelta(rng.randrange(40_000) if n % 3 else 0),
        }
        for n in range(1500)
    ]
    perturbations = [
        lambda p: {"nom": make_name(8), "ins": " ".join(p["ins"])},
        lambda p: {"nom": make_name(8), "ins": None},
        lambda p: {"nom": (p["nom"][:3] + p["nom"][4:]).upper(), "ins": None},
        lambda p: {"prenom": p["prenom"] + "e", "ins": p["ins"][:12]},
        lambda p: {"nom": p["nom"].replace("é", "e"), "date_naissance": None},
    ]
    originals = [patient for patient in patients if patient["id"] % 3][:100]
    duplicates = [
        p | perturbations[n % 5](p) | {"id": 5000 + p["id"]}
        for n, p in enumerate(originals)
    ]
    write_extracts(tmp_path, {"patient": patients + duplicates})

    actual_pairs = set(
        collect_sorted_rows(
            link_similar_patients(spark, tmp_path), "first_id", "second_id"
        )
    )
    expected_pairs = {(patient["id"], 5000 + patient["id"]) for patient in originals}
    assert len(actual_pairs & expected_pairs) >= 0.95 * len(expected_pairs)
    assert len(actual_pairs & expected_pairs) >= 0.95 * len(actual_pairs)


def test_links_are_distinct_ordered_pairs_with_valid_probabilities(spark, folder):
    links = collect_sorted_rows(
        link_similar_patients(spark, folder, 0), "first_id", "second_id", "score"
    )
    assert len({link[:2] for link in links}) == len(links)
    assert all(
        first_id < second_id and 0 <= score <= 1 for first_id, second_id, score in links
    )


def test_linkage_matches_brute_force_scoring_within_blocks(
    spark, tmp_path, monkeypatch
):
    # Synthetic patients from small pools, so blocks contain non-matches, often with the lowest ID.
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdef", k=5)) for _ in range(150)]

    def make_patient():
        health_id = rng.choice(["0" * 15, None, f"{rng.randrange(10**15):015}"])
        birth_date = date(1950, 1, 1) + timedelta(40 * rng.randrange(60))
        return [health_id, rng.choice(names), rng.choice(names[:30]), birth_date]

    patients = [make_patient() for _ in range(600)]
    for original in patients[300:] * 2:
        duplicate = list(original)
        field_index = rng.randrange(4)
        typo = original[field_index][1:] if field_index in (1, 2) else None
        duplicate[field_index] = rng.choice([None, typo, make_patient()[field_index]])
        patients.append(duplicate)
    write_extracts(
        tmp_path, {"patient": [(n, *values) for n, values in enumerate(patients)]}
    )

    profiles_df = linkage.compute_match_weights(
        Database.open(spark, tmp_path).stored("patient")
    )
    blocking_keys = {
        row.id: {(*block, *map(row.__getitem__, block)) for block in linkage.BLOCKS}
        for row in profiles_df.collect()
    }
    pairs = [
        (a, b)
        for a, b in combinations(sorted(blocking_keys), 2)
        if any(None not in key for key in blocking_keys[a] & blocking_keys[b])
    ]
    score_pairs = linkage.score_pairs
    candidate_dfs = []
    all_scores_df = score_pairs(
        make_dataframe(spark, pairs, "first_id bigint, second_id bigint"), profiles_df
    )
    monkeypatch.setattr(
        linkage,
        "score_pairs",
        lambda *args: candidate_dfs.append(args[0]) or score_pairs(*args),
    )

    links = collect_sorted_rows(link_similar_patients(spark, tmp_path))
    assert len(links) > 100 and links == collect_sorted_rows(
        all_scores_df.filter("score >= 0.5")
    )
    assert candidate_dfs[0].count() < len(pairs) / 20


def test_small_same_name_blocks_are_not_exploded_into_typo_variants(
    spark, tmp_path, monkeypatch
):
    # Synthetic patients in same-name groups of 20, plus one duplicate with a typo in the health ID.
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdefgh", k=7)) for _ in range(30)]
    patients = [
        (
            n,
            f"{rng.randrange(10**14):015}",
            name,
            name,
            date(1930, 1, 1) + timedelta(37 * n),
        )
        for n, name in enumerate(names * 20)
    ]
    patients.append((600, "9" + patients[0][1][1:], *patients[0][2:]))
    write_extracts(tmp_path, {"patient": patients})
    join_group_summary = linkage.join_group_summary
    shuffle_row_counts = []

    def join_group_summary_spy(df, *args):
        shuffle_row_counts.append(df.count())
        return join_group_summary(df, *args)

    monkeypatch.setattr(linkage, "join_group_summary", join_group_summary_spy)
    links = collect_sorted_rows(
        link_similar_patients(spark, tmp_path), "first_id", "second_id", "ins"
    )
    assert links == [(0, 600, "slip")]
    assert sum(shuffle_row_counts) <= len(linkage.BLOCKS) * len(patients)


@pytest.mark.parametrize(
    "at_once, min_score", [(1, 0.5), (5, 0.01), (5, 0), (1000, 0.5)]
)
def test_links_are_independent_of_block_splitting(
    spark, tmp_path, monkeypatch, at_once, min_score
):
    # Synthetic patients duplicated with every mix of equal, mistyped, null and different fields.
    rng = random.Random(11)
    names = ["".join(rng.choices("abcdef", k=5)) for _ in range(60)]

    def make_patient():
        health_id = rng.choice(["0" * 15, f"{rng.randrange(10**15):015}"])
        birth_date = date(1950, 1, 1) + timedelta(400 * rng.randrange(40))
        return health_id, rng.choice(names), rng.choice(names[:20]), birth_date

    patients = []
    for agreement_pattern in product(range(4), repeat=4):
        health_id, surname, given_name, birth_date = original = make_patient()
        mistyped = (
            health_id[1:] + "7",
            surname[1:],
            given_name + "e",
            birth_date + timedelta(1),
        )
        variants = original, mistyped, (None,) * 4, make_patient()
        patients += [
            original,
            [
                variants[variant][field]
                for field, variant in enumerate(agreement_pattern)
            ],
        ]
    rng.shuffle(patients)
    write_extracts(
        tmp_path, {"patient": [(n, *values) for n, values in enumerate(patients)]}
    )

    profiles_df = linkage.compute_match_weights(
        Database.open(spark, tmp_path).stored("patient")
    )
    records = [row.asDict() for row in profiles_df.orderBy("id").collect()]
    pairs = [
        (a["id"], b["id"])
        for a, b in combinations(records, 2)
        if any(
            all(a[f] is not None and a[f] == b[f] for f in block)
            for block in linkage.BLOCKS
        )
    ]
    all_scores_df = linkage.score_pairs(
        make_dataframe(spark, pairs, "first_id bigint, second_id bigint"), profiles_df
    )

    monkeypatch.setattr(linkage, "COMPARED_AT_ONCE", at_once)
    links = collect_sorted_rows(link_similar_patients(spark, tmp_path, min_score))
    assert len(links) > 5 and links == collect_sorted_rows(
        all_scores_df.filter(f"score >= {min_score}")
    )
