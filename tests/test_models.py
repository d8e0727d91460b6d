"""Tests that evaluate models against simple baselines on held-out rows and check for data leakage."""

import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions.sql import VALID_CASES
from blotter.models import forecast, jobs
from blotter.models import peer_groups as grouping
from blotter.models.holdout import is_held_out
from blotter.models.linkage import link_people
from blotter.models.peer_groups import cluster_stations
from blotter.sources.inputs import read_table
from blotter.sources.police import CRIME, REPORTER, WITNESS
from tests.support import bag, connect_duckdb, get_expected_rows, make_df

pytestmark = pytest.mark.usefixtures("scalable_plans_only")

CLOSURE_EXAMPLES = f"""(
SELECT reported_crime_id AS id, fk1_crime_type_id AS type_id, coalesce(crime_status = 'CLOSED'
       AND date_closed BETWEEN date_reported AND date_reported + INTERVAL 30 DAY, false) AS quick
FROM {VALID_CASES} WHERE date_reported <= (SELECT max(date_reported) - INTERVAL 30 DAY FROM pl_reported_crime))
"""


def query_scalar(data_dir, query):
    ((value,),) = get_expected_rows(data_dir, query)
    return value


@pytest.fixture
def altered_sample(spark, sample_dir, warehouse):
    """Provide a function that writes a copy of the sample crimes with one column overridden in matching rows."""

    def write_altered_sample(column, condition, value):
        crimes_df = read_table(spark, sample_dir, CRIME)
        warehouse.replace(
            CRIME,
            crimes_df.withColumn(
                column, F.when(condition, value).otherwise(F.col(column))
            ),
        )
        return warehouse.location

    return write_altered_sample


def test_every_held_out_example_gets_a_probability(spark, data_sets):
    for data_dir in data_sets:
        predictions = jobs.predict_quick_closure(spark, data_dir).collect()
        held_out = get_expected_rows(
            data_dir, f"SELECT id, quick FROM {CLOSURE_EXAMPLES} WHERE id % 5 = 0"
        )
        assert Counter(row[:2] for row in predictions) == held_out
        assert all(0 < row.probability < 1 for row in predictions)


def test_closure_model_beats_per_type_rate_baseline_without_label_leakage(
    spark, sample_dir, altered_sample
):
    baseline_query = f"""
    SELECT avg((quick::INT - rate) ** 2)
    FROM (SELECT *, avg(quick::INT) FILTER (id % 5 <> 0) OVER (PARTITION BY type_id) AS rate FROM {CLOSURE_EXAMPLES})
    WHERE id % 5 = 0
    """
    predictions = jobs.predict_quick_closure(spark, sample_dir).collect()
    squared_errors = [
        (row.probability - row.closed_in_30_days) ** 2 for row in predictions
    ]
    assert np.mean(squared_errors) < query_scalar(sample_dir, baseline_query)
    masked_predictions = jobs.predict_quick_closure(
        spark, altered_sample("date_closed", is_held_out(), None)
    ).collect()
    assert sorted(row.probability for row in masked_predictions) == pytest.approx(
        sorted(row.probability for row in predictions)
    )


def test_every_non_training_crime_gets_a_type_seen_in_training(spark, data_sets):
    crimes_query = "SELECT reported_crime_id AS id, fk1_crime_type_id AS type_id FROM pl_reported_crime WHERE id IS NOT NULL"
    for data_dir in data_sets:
        predictions = jobs.impute_crime_type(spark, data_dir).collect()
        non_training_rows = get_expected_rows(
            data_dir, f"{crimes_query} AND (id % 5 = 0 OR type_id IS NULL)"
        )
        assert Counter(row[:2] for row in predictions) == non_training_rows
        assert {row.predicted_type_id for row in predictions} <= {
            type_id
            for _, type_id in get_expected_rows(data_dir, crimes_query)
            - non_training_rows
        }


def test_type_model_beats_per_station_mode_baseline_without_label_leakage(
    spark, sample_dir, altered_sample
):
    baseline_query = """
    SELECT avg((fk1_crime_type_id = usual)::INT)
    FROM (SELECT *, mode(fk1_crime_type_id) FILTER (reported_crime_id % 5 <> 0)
                    OVER (PARTITION BY fk2_station_id) AS usual FROM pl_reported_crime)
    WHERE reported_crime_id % 5 = 0
    """
    predictions_df = jobs.impute_crime_type(spark, sample_dir)
    is_correct = [
        row.known_type_id == row.predicted_type_id
        for row in predictions_df.dropna().collect()
    ]
    assert np.mean(is_correct) > query_scalar(sample_dir, baseline_query)
    masked_predictions_df = jobs.impute_crime_type(
        spark, altered_sample("fk1_crime_type_id", is_held_out(), 999)
    )
    assert bag(masked_predictions_df.drop("known_type_id")) == bag(
        predictions_df.drop("known_type_id")
    )


def test_predicted_type_is_null_without_training_rows(spark, warehouse):
    warehouse.replace(CRIME, make_df(spark, CRIME, [(5, None, None, None, 101), (6,)]))
    assert bag(jobs.impute_crime_type(spark, warehouse.location)) == bag(
        [(5, 101, None), (6, None, None)]
    )


def test_every_station_with_history_is_forecast_for_twelve_months(spark, data_sets):
    actuals_query = f"""
    WITH reports AS (SELECT fk2_station_id AS station_id, date_trunc('month', date_reported) AS month FROM {VALID_CASES}
                     WHERE station_id IS NOT NULL AND month IS NOT NULL),
         test AS (SELECT (SELECT max(month) FROM reports) - to_months(back::INT) AS ahead FROM range(12) r(back))
    SELECT station_id, ahead::DATE, count(*) FILTER (month = ahead), count(*) FILTER (month = ahead - INTERVAL 1 YEAR)
    FROM reports, test GROUP BY 1, 2 HAVING min(month) < (SELECT min(ahead) FROM test)
    """
    for data_dir in data_sets:
        forecasts = jobs.forecast_station_cases(spark, data_dir).collect()
        assert Counter(row[:4] for row in forecasts) == get_expected_rows(
            data_dir, actuals_query
        )
        assert all(0 <= row.forecast_cases < float("inf") for row in forecasts)


def test_forecast_beats_prior_year_baseline_without_test_year_leakage(
    spark, sample_dir, altered_sample
):
    forecast_pdf = (
        jobs.forecast_station_cases(spark, sample_dir)
        .sort("station_id", "month_start")
        .toPandas()
    )
    errors = [
        np.linalg.norm(forecast_pdf[prediction_col] - forecast_pdf.actual_cases)
        for prediction_col in ("forecast_cases", "year_before_cases")
    ]
    assert errors[0] < errors[1]
    masked_dir = altered_sample(
        "fk2_station_id", F.col("date_reported") >= forecast_pdf.month_start.min(), 1
    )
    masked_forecast_pdf = (
        jobs.forecast_station_cases(spark, masked_dir)
        .sort("station_id", "month_start")
        .toPandas()
    )
    assert list(masked_forecast_pdf.forecast_cases) == pytest.approx(
        list(forecast_pdf.forecast_cases)
    )


def test_forecast_captures_seasonality_and_trend_and_ignores_outlier_month():
    totals = {
        month: round(1000 * (2 + month % 12) * 1.1 ** (month // 12))
        for month in range(72)
    }
    history = {month: totals[month] for month in range(60)} | {50: 10**7}
    assert forecast.forecast_totals(history, 60) == pytest.approx(
        [totals[month] for month in range(60, 72)], rel=0.01
    )
    assert forecast.forecast_totals({57: 6}, 60) == [2] * 12


def test_every_historical_month_affects_forecast():
    history = {month: 1000 + 40 * (month % 12) + 3 * month for month in range(-5, 108)}
    original_forecast = forecast.forecast_totals(history, 108)
    for month, total in history.items():
        assert (
            forecast.forecast_totals(history | {month: total + 50}, 108)
            != original_forecast
        )


def assert_clusters_converged(clusters_df, data_dir):
    """Assert that every station is assigned to the peer group with the nearest centroid."""
    counts_query = f"SELECT fk2_station_id AS station, fk1_crime_type_id AS kind, count(*) AS n FROM {VALID_CASES} GROUP BY ALL"
    clusters_pdf = clusters_df.toPandas().set_index("station_id").sort_index()
    with connect_duckdb(data_dir) as connection:
        counts_pdf = (
            connection.sql(counts_query)
            .df()
            .dropna()
            .pivot(index="station", columns="kind", values="n")
            .fillna(0)
        )
    assert clusters_pdf.cases.to_dict() == counts_pdf.sum(axis=1).to_dict()
    if not clusters_pdf.empty:
        assert set(clusters_pdf.peer_group) == {1, 2, 3, 4}
        profiles = counts_pdf.div(counts_pdf.sum(axis=1), axis=0).to_numpy()
        centroids = np.array(
            [
                profiles[clusters_pdf.peer_group == group].mean(axis=0)
                for group in (1, 2, 3, 4)
            ]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assert list(clusters_pdf.distance) == pytest.approx(
            np.choose(clusters_pdf.peer_group - 1, distances.T).tolist(), abs=1e-6
        )
        assert list(clusters_pdf.distance) == pytest.approx(
            distances.min(axis=1), abs=1e-6
        )


def test_every_station_is_assigned_to_nearest_centroid(spark, data_sets):
    for data_dir in data_sets:
        assert_clusters_converged(
            jobs.cluster_station_profiles(spark, data_dir), data_dir
        )


@pytest.mark.parametrize("dimensions", [1, 2])
def test_peer_groups_converge_from_poor_initial_clustering(
    spark, hostile_dir, monkeypatch, dimensions
):
    monkeypatch.setattr(grouping, "FOLDED_DIMENSIONS", dimensions)
    assert_clusters_converged(
        cluster_stations(read_table(spark, hostile_dir, CRIME), first_iterations=1),
        hostile_dir,
    )


@pytest.mark.parametrize("different", [1, 2, 4])
def test_peer_group_count_equals_distinct_profile_count(spark, different):
    station_crime_types = [
        (101,),
        (102,),
        (101,) * 500 + (102,),
        (101,) * 501 + (102,),
    ][:different] + [(101,)] * 30
    rows = [
        (1, None, "OPEN", None, type_id, station_id)
        for station_id, type_ids in enumerate(station_crime_types)
        for type_id in type_ids
    ]
    assignments = cluster_stations(make_df(spark, CRIME, rows)).collect()
    assert {row.peer_group for row in assignments} == set(range(1, different + 1))
    assert [row.distance for row in assignments] == pytest.approx(
        [0] * len(station_crime_types), abs=1e-6
    )


def test_linkage_matches_typos_but_not_housemates_or_placeholders(spark):
    # Synthetic people. Reporter n is witness n, except for ids 300 to 399, which share only the address.
    rng = random.Random(0)

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    witnesses = [
        (n, f"{random_word()} {random_word()}", f"{n} {random_word()} row")
        for n in range(1_000)
    ]
    perturbations = [
        str.upper,
        lambda text: text[1:],
        lambda text: text + "x",
        lambda text: text.replace(" ", "  "),
        str,
    ]
    reporters = [
        (n, rng.choice(perturbations)(name), address.title())
        for n, name, address in witnesses[:250]
    ]
    reporters += [(n, name, address[:-1]) for n, name, address in witnesses[250:280]]
    reporters += [
        (n, name[:3] + name[4:], address[:-1])
        for n, name, address in witnesses[280:300]
    ]
    reporters += [
        (n, f"{random_word()} {random_word()}", address)
        for n, _, address in witnesses[300:400]
    ]
    placeholders = [(n, "Anonymous Caller", "Not Given") for n in range(2_000, 2_200)]
    hostel_residents = [
        (n, f"{random_word()} {random_word()}", "The Hostel")
        for n in range(3_000, 3_100)
    ]
    witnesses += hostel_residents
    reporters += [(n, name[2:], address) for n, name, address in hostel_residents[:20]]

    input_dfs = make_df(spark, REPORTER, reporters + placeholders), make_df(
        spark, WITNESS, witnesses + placeholders
    )
    likely_matches_df = (
        link_people(*input_dfs)
        .pairs.where("match_probability > 0.5")
        .select("reporter_id", "witness_id")
    )
    assert bag(likely_matches_df) == bag(
        [(n, n) for n in [*range(300), *range(3_000, 3_020)]]
    )


def test_linkage_is_consistent_across_block_sizes_and_drops_no_witnesses(spark):
    # Synthetic people. The Ann Lee with the lowest id shares reporter 3's address, as does her higher-id duplicate.
    def make_same_name_witnesses(start_id, name, count):
        return [(start_id + n, name, f"{n} {n} {n} {name} Row") for n in range(count)]

    witnesses = [
        *make_same_name_witnesses(100, "Ann Lee", 64),
        *make_same_name_witnesses(200, "Bo Fox", 65),
        (900, "ANN LEE", "0 0 0 Ann Lee Row"),
    ]
    witnesses += [
        (901, "Bo Fox", None),
        (902, "Zebedee Quarrington", "14 Larkspur Terrace"),
    ]
    reporters = [(1, "Ann Lee"), (2, "Bo Fox"), (3, "Ann Lee", "0 0 0 Ann Lee Row")]
    reporters += [(4, "Zebedee Quarington", "14 Larkspur Terace")]
    input_dfs = make_df(spark, REPORTER, reporters), make_df(spark, WITNESS, witnesses)
    pairs_df, groups_df = link_people(*input_dfs)
    assert bag(
        pairs_df.drop("review_rank", "witness_group", "match_probability")
    ) == bag(
        [
            (1, 100, 65, "same", "missing"),
            (2, 200, 65, "same", "missing"),
            (2, 901, 1, "same", "missing"),
            (3, 100, 2, "same", "same"),
            (3, 101, 63, "same", "different"),
            (4, 902, 1, "one_edit", "one_edit"),
        ]
    )
    paired_witnesses = groups_df.join(pairs_df, "witness_group", "left_semi").collect()
    assert {row.witness_id for row in paired_witnesses} == {
        witness[0] for witness in witnesses
    }
    assert bag(link_people(*input_dfs, direct_limit=0).pairs) == bag(pairs_df)


def test_linkage_ranks_unique_pairs_by_descending_probability(spark, data_sets):
    for data_dir in data_sets:
        pairs = (
            jobs.learned_witness_linkage(spark, data_dir).sort("review_rank").collect()
        )
        probabilities = [pair.match_probability for pair in pairs]
        assert [pair.review_rank for pair in pairs] == list(range(1, len(pairs) + 1))
        assert len({(pair.reporter_id, pair.witness_group) for pair in pairs}) == len(
            pairs
        )
        assert probabilities == sorted(probabilities, reverse=True)
        assert all(0 <= probability <= 1 for probability in probabilities)
