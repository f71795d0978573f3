"""Test approximations and models against brute-force results or held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
import pytest

from lintel.catalog import JOBS
from lintel.operators.kmeans import fit_centroids
from lintel.operators.neighbours import BLOCK_SIZE, find_most_correlated
from lintel.operators.regression import fit_least_squares
from lintel.sql import build_query
from tests import building as b
from tests.comparing import assert_same_rows, run_sql, to_tuples

SERIES_KEY_COLUMNS = ["sector", "work_type", "building_type", "region_type", "region"]
AREA_DWELLINGS_FILTER = (
    "(region_type, measure, sector, work_type) = ('SA2', '1', '9', 'TOT')"
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def values(
    input_dir: str, condition: str = "true", cube: str = "approvals"
) -> pd.DataFrame:
    """Return the current non-null observations that match a SQL condition."""
    current_query = build_query(f"current_{cube}")
    query = f"FROM ({current_query}) WHERE obs_value IS NOT NULL AND {condition}"
    return run_sql(query, input_dir).to_pandas()


def test_approx_profile_is_within_five_percent(spark, input_dir):
    exact = run_sql(
        f"""SELECT region_type, year(month_start), count(*), count(DISTINCT region),
                   count(DISTINCT (measure, {', '.join(SERIES_KEY_COLUMNS)})),
                   count(DISTINCT (measure, month, {', '.join(SERIES_KEY_COLUMNS)}))
            FROM ({build_query("approvals_deliveries")})
            GROUP BY ROLLUP (region_type, year(month_start))""",
        input_dir,
    )
    estimates = {
        row[:2]: row[2:]
        for row in to_tuples(JOBS["approx_cube_profile"](spark, input_dir))
    }
    assert len(estimates) == len(exact)
    for region_type, year, row_count, *distinct_counts in to_tuples(exact):
        assert estimates[region_type, year][0] == row_count
        assert list(estimates[region_type, year][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, input_dir):
    observations = values(input_dir, "region_type = 'SA2'")
    keys = [
        "measure",
        "sector",
        "work_type",
        "building_type",
        observations.month.str[:4].astype(int),
    ]
    groups = {key: sorted(group) for key, group in observations.groupby(keys).obs_value}
    actual = to_tuples(JOBS["approx_value_quantiles"](spark, input_dir))
    assert len(actual) == len(groups)
    for *key, size, min_value, p10, p50, p90, p99, max_value in actual:
        group = groups[tuple(key)]
        assert (size, min_value, max_value) == (len(group), group[0], group[-1])
        assert p10 <= p50 <= p90 <= p99
        for quantile, estimate in [(0.1, p10), (0.5, p50), (0.9, p90), (0.99, p99)]:
            ranks = range(
                bisect_left(group, estimate) + 1, bisect_right(group, estimate) + 1
            )
            assert any(abs(rank - quantile * size) <= 0.01 * size + 1 for rank in ranks)


def test_derived_types_match_iterative_substitution(spark, input_dir):
    codes = run_sql(build_query("codes"), input_dir).to_pylist()
    parents = {
        c["code"]: c["parent_code"] for c in codes if c["dimension"] == "BUILDING_TYPE"
    }
    children = {
        code: [child for child in parents if parents[child] == code] for code in parents
    }
    values_by_key = defaultdict(dict)
    for row in values(input_dir).itertuples(index=False):
        if row.building_type in parents:
            values_by_key[row[:3], row[4:7]][row.building_type] = row.obs_value

    expected = []
    for (key_prefix, key_suffix), known in values_by_key.items():
        for iteration in count(1):
            derived = {}
            for code in parents.keys() - known.keys():
                siblings = [
                    other for other in children.get(parents[code], []) if other != code
                ]
                if children[code] and known.keys() >= set(children[code]):
                    derived[code] = (
                        sum(known[child] for child in children[code]),
                        "children",
                    )
                elif known.keys() >= {parents[code], *siblings}:
                    derived[code] = (
                        known[parents[code]] - sum(known[s] for s in siblings),
                        "parent",
                    )
            if not derived:
                break
            for code, (value, source) in derived.items():
                known[code] = value
                expected.append(
                    (*key_prefix, code, *key_suffix, round(value, 3), iteration, source)
                )
    assert {row[-2:] for row in expected} >= {
        (1, "children"),
        (2, "children"),
        (3, "parent"),
    }
    assert_same_rows(JOBS["derive_missing_types"](spark, input_dir), expected)


def check_peers_and_get_recall(
    actual: list[tuple], profiles: pd.DataFrame, num_peers: int = 5
) -> float:
    """Validate (key, rank, peer, correlation) rows and return recall against the exact top peers."""
    correlations = profiles.T.corr()
    num_peers = min(num_peers, len(profiles) - 1)
    peers_by_key = defaultdict(list)
    for key, _, peer, correlation in sorted(actual):
        assert correlation == pytest.approx(correlations.at[key, peer], abs=1e-9)
        peers_by_key[key].append((-correlation, peer))
    hits = 0
    for key in profiles.index:
        assert peers_by_key[key] == sorted(peers_by_key[key])
        assert (
            len({peer for _, peer in peers_by_key[key]} - {key})
            == len(peers_by_key[key])
            == num_peers
        )
        threshold = correlations[key].drop(key).nlargest(num_peers).min()
        hits += sum(
            -neg_correlation >= threshold - 1e-9
            for neg_correlation, _ in peers_by_key[key]
        )
    return hits / len(actual)


@pytest.mark.parametrize(
    ("block_size", "least_recall"), [(1024, 1.0), (BLOCK_SIZE, 0.9), (16, 0.8)]
)
def test_similar_areas_meets_minimum_recall(
    spark, sample_dir, block_size, least_recall
):
    recent_filter = "month BETWEEN '2022-11' AND '2024-10'"
    condition = f"{AREA_DWELLINGS_FILTER} AND building_type = 'TOT' AND {recent_filter}"
    wide = values(sample_dir, condition).pivot(
        index="region", columns="month", values="obs_value"
    )
    eligible = wide[wide.nunique(axis=1) > 1].dropna()
    actual = to_tuples(JOBS["similar_areas"](spark, sample_dir, block_size=block_size))
    assert check_peers_and_get_recall(actual, eligible) >= least_recall


def test_finds_peers_in_noisy_data_with_many_duplicates(spark, many_partitions):
    noise = np.random.default_rng(8).poisson(20, (1500, 24)).astype(float)
    noise[::3] = noise[0]
    profiles = pd.DataFrame(
        noise, index=[f"{number:04d}" for number in range(len(noise))]
    )
    df = spark.createDataFrame(
        list(zip(profiles.index, noise.tolist())), ["key", "profile"]
    )
    peers_df = find_most_correlated(df, 5, block_size=128).select(
        "key", "rank_no", "peer", "correlation"
    )
    assert check_peers_and_get_recall(to_tuples(peers_df), profiles) >= 0.8


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_pairs_when_fewer_series_than_peers(spark, size):
    df = spark.range(size).selectExpr(
        "STRING(id) AS key", "array(0D, 1D, id) AS profile"
    )
    assert find_most_correlated(df, 5).count() == size * (size - 1)


def test_clusters_are_compact_and_deterministic(spark, sample_dir, request):
    result = (
        JOBS["cluster_areas"](spark, sample_dir)
        .toPandas()
        .set_index("region")
        .sort_index()
    )
    observations = values(
        sample_dir,
        f"{AREA_DWELLINGS_FILTER} AND building_type IN ('110', '120', '130')",
    )
    monthly = observations.pivot(
        index=["region", "month"], columns="building_type", values="obs_value"
    )
    sums = monthly.dropna().groupby("region").sum()
    sums = sums[sums.sum(axis=1) > 0]
    shares = result.filter(like="share").to_numpy()
    centroids = result.filter(like="centre").to_numpy()
    assert list(result.index) == list(sums.index)
    assert shares == pytest.approx(sums.div(sums.sum(axis=1), axis=0).to_numpy())

    assert set(result.cluster_no) == {0, 1, 2, 3}
    means = (
        result.filter(like="share")
        .groupby(result.cluster_no)
        .transform("mean")
        .to_numpy()
    )
    assert centroids == pytest.approx(means, abs=0.001)
    squared_distances = ((shares - centroids) ** 2).sum(axis=1)
    assert squared_distances == pytest.approx(
        ((shares[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert squared_distances.sum() <= 0.15 * ((shares - shares.mean(axis=0)) ** 2).sum()

    request.getfixturevalue("many_partitions")
    rerun_df = JOBS["cluster_areas"](spark, sample_dir).select("region", "cluster_no")
    assert dict(to_tuples(rerun_df)) == result.cluster_no.to_dict()


@pytest.mark.parametrize(
    ("points", "centres"),
    [
        ([], 0),
        ([1 / 3] * 5, 1),
        ([0.1, 0.1, 2 / 3], 2),
        ([0.51, 0.511, 0.512, 0.513, 0.514], 4),
    ],
)
def test_fits_k_centroids_unless_too_few_distinct_points(spark, points, centres):
    df = spark.createDataFrame([(x, 1 - x) for x in points], "a double, b double")
    assert len(fit_centroids(df, ["a", "b"], 4)) == centres


def test_lag_model_matches_numpy_least_squares(spark, sample_dir):
    monthly = values(sample_dir, "measure = '1' AND region_type = 'STE'")
    quarter = pd.PeriodIndex(monthly.month, freq="M").asfreq("Q")
    keys = ["sector", "work_type", "building_type", "region", quarter]
    approved = monthly.groupby(keys).obs_value.sum(min_count=3).dropna().to_dict()
    examples = defaultdict(list)
    commencements = values(
        sample_dir, "(measure, price_adj, tsest) = ('M6', 'CUR', '10')", "activity"
    )
    for row in commencements.itertuples():
        key = row.sector_own, row.bld_work_type, row.type_bldg
        lags = [
            approved.get((*key, row.region, pd.Period(row.quarter) - lag))
            for lag in range(3)
        ]
        if None not in lags:
            examples[key].append([1.0, *lags, row.obs_value])

    expected = []
    for key, rows in examples.items():
        if len(rows) >= 12:
            matrix = np.array(rows)
            coefficients, rss, *_ = np.linalg.lstsq(matrix[:, :4], matrix[:, 4])
            expected.append(
                (
                    *key,
                    len(rows),
                    *coefficients.tolist(),
                    (rss.item() / len(rows)) ** 0.5,
                )
            )
    assert expected
    assert_same_rows(JOBS["commencement_lag_model"](spark, sample_dir), expected)


def test_nowcast_recovers_held_out_commencements(spark, land):
    rng = np.random.default_rng(7)
    months = b.months("2020-01", 36)
    quarters = b.quarter_range(2020, 12)
    approvals, activity, expected = [], [], []
    for state, num_published in (
        ("000001", 10),
        ("000002", 11),
        ("never published", 0),
    ):
        monthly = rng.integers(50, 150, len(months)).astype(float)
        approved = monthly.reshape(-1, 3).sum(axis=1)
        commenced = (4 + np.convolve(approved, [0.5, 0.3, 0.1])).tolist()
        approvals += [
            b.approval(*month, region=state) for month in zip(months, monthly)
        ]
        # A null between published quarters must not be nowcast.
        published = [*commenced[:5], None, *commenced[6:]][:num_published]
        activity += [
            b.activity(*quarter, region=state) for quarter in zip(quarters, published)
        ]
        if num_published:
            horizons = enumerate(range(num_published, len(quarters)), 1)
            expected += [
                (state, quarters[n], horizon, approved[n], commenced[n])
                for horizon, n in horizons
            ]
    input_dir = land(approvals_obs=approvals, activity_obs=activity)
    nowcast_df = JOBS["nowcast_commencements"](spark, input_dir)
    assert_same_rows(nowcast_df.drop("sector", "work_type", "building_type"), expected)


def test_rank_deficient_fit_returns_nulls(spark):
    feature_fns = {
        "exact": lambda n: (n * 0.1, n * n),
        "dependent": lambda n: (n * 0.1, n * 0.3 + 7),
        "constant": lambda n: (n * 0.1, 0.1),
    }
    rows = [
        (key, *map(float, fn(n))) for key, fn in feature_fns.items() for n in range(15)
    ]
    features_df = spark.createDataFrame(rows, "key string, a double, b double")
    fits_df = fit_least_squares(
        features_df.selectExpr("*", "5 + 2 * a - b AS y"), ["key"], "y", ["a", "b"]
    )
    null_fits = [(key, 15, None, None, None, None) for key in ("dependent", "constant")]
    assert_same_rows(fits_df, [("exact", 15, 5.0, 2.0, -1.0, 0.0), *null_fits])


def test_forecast_beats_seasonal_naive_baseline_on_holdout(spark, sample_dir):
    observations = values(sample_dir, "measure = '1'")
    training = observations[observations.month <= "2023-10"].groupby(SERIES_KEY_COLUMNS)
    series_stats = training.agg(
        size=("month", "size"),
        recent=("month", lambda month: (month >= "2022-11").sum()),
        scale=("obs_value", lambda value: 1 + value.abs().mean()),
    ).query("size >= 24 and recent == 12")
    result = (
        JOBS["forecast_approvals"](spark, sample_dir)
        .toPandas()
        .join(series_stats, SERIES_KEY_COLUMNS)
    )
    assert len(result) == result.scale.count() == 12 * len(series_stats)
    assert sorted(set(result.month)) == b.months("2023-11", 12)
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()

    actuals = observations.set_index([*SERIES_KEY_COLUMNS, "month"]).obs_value
    prior_year = result.assign(
        month=(pd.PeriodIndex(result.month, freq="M") - 12).astype(str)
    )
    assert result.actual.equals(
        result.join(actuals, [*SERIES_KEY_COLUMNS, "month"]).obs_value
    )
    assert result.baseline.equals(
        prior_year.join(actuals, [*SERIES_KEY_COLUMNS, "month"]).obs_value
    )
    abs_errors = result[["forecast", "baseline"]].sub(result.actual, axis=0).abs()
    scaled_errors = abs_errors.div(result.scale, axis=0)
    assert scaled_errors.forecast.sum() <= 0.95 * scaled_errors.baseline.sum()


def test_future_values_do_not_leak_into_forecast(spark, land):
    history = [
        b.approval(month, float(level * (index % 12)), region=str(level))
        for level in (0, -1, 5)
        for index, month in enumerate(b.months("2021-11", 24))
    ]
    input_dir = land(approvals_obs=history)
    initial_forecast = to_tuples(
        JOBS["forecast_approvals"](spark, input_dir).drop("actual")
    )
    assert len(initial_forecast) == 36 and all(row[-1] >= 0 for row in initial_forecast)
    land(
        approvals_obs=[
            b.approval(month, 1e6, region="5") for month in b.months("2023-11", 12)
        ]
    )
    assert_same_rows(
        JOBS["forecast_approvals"](spark, input_dir).drop("actual"), initial_forecast
    )


def test_seasonal_adjustment_recovers_known_pattern(spark, land):
    rng = np.random.default_rng(9)
    months = b.months("2016-01", 96)
    pattern = np.tile([0.6, 0.9, 1.1, 1.0, 1.2, 1.0, 1.1, 1.1, 1.0, 1.1, 1.1, 0.8], 8)
    trend = np.linspace(400, 700, 96)
    observed = trend * pattern * rng.normal(1, 0.02, 96)
    observed[40] *= 10
    noise = rng.poisson(3, 96)
    series = {"seasonal": observed, "noise": noise, "zero": [0] * 96, "short": [5] * 23}
    rows = [
        b.approval(month, float(value), region=name)
        for name, obs_values in series.items()
        for month, value in zip(months, obs_values)
        if month != "2020-03"
    ]
    result = JOBS["seasonal_adjustment"](spark, land(approvals_obs=rows)).toPandas()
    assert len(result) == len(rows)
    by_region = dict(list(result.sort_values("month").groupby("region")))

    seasonal = by_region["seasonal"]
    present_mask = np.array(months) != "2020-03"
    assert seasonal.seasonal_factor.to_numpy() == pytest.approx(
        pattern[present_mask], abs=0.04
    )
    assert seasonal.trend.to_numpy() == pytest.approx(trend[present_mask], rel=0.05)
    assert seasonal.seasonal_factor[:12].mean() == pytest.approx(1)
    reconstructed = seasonal.seasonally_adjusted * seasonal.seasonal_factor
    assert reconstructed.to_numpy() == pytest.approx(observed[present_mask])
    assert by_region["noise"].seasonal_factor.to_numpy() == pytest.approx(1, abs=0.2)
    assert set(by_region["zero"].seasonal_factor) == {1} and set(
        by_region["zero"].trend
    ) == {0}
    assert (
        by_region["short"][["seasonal_factor", "seasonally_adjusted", "trend"]]
        .isna()
        .all(axis=None)
    )


def test_trend_scales_linearly_and_preserves_sparse_series_totals(spark, land):
    month_index = np.arange(98)
    series = {
        "every seventh month": 400.0 * (month_index % 7 == 3),
        "every July": 90.0 * (month_index % 12 == 6),
        "slipped": np.where(month_index == 50, 30.0, 3.0),
        "collapsing": np.where(month_index < 80, 500.0, 0.0),
    }
    rows = [
        b.approval(month, value * scale, region=name, measure=measure)
        for name, obs_values in series.items()
        for measure, scale in (("1", 1), ("2", 0.001))
        for month, value in zip(b.months("2016-01", 98), obs_values.tolist())
    ]
    result = JOBS["seasonal_adjustment"](spark, land(approvals_obs=rows)).toPandas()
    trends = result.pivot(index="month", columns=["measure", "region"], values="trend")
    assert (trends >= 0).all(axis=None)
    assert (1000 * trends["2"][list(series)]).to_numpy() == pytest.approx(
        trends["1"][list(series)].to_numpy(), abs=1e-6
    )
    totals = {name: obs_values.sum() for name, obs_values in series.items()} | {
        "slipped": 3.0 * 98
    }
    assert trends["1"].sum().to_dict() == pytest.approx(totals, rel=0.05)


def test_trend_retains_at_least_half_of_each_sample_series_total(spark, sample_dir):
    result = JOBS["seasonal_adjustment"](spark, sample_dir).dropna().toPandas()
    totals = result.groupby(["measure", *SERIES_KEY_COLUMNS])[
        ["obs_value", "trend"]
    ].sum()
    assert (result.trend >= 0).all()
    assert (totals.trend >= totals.obs_value / 2).all()


def test_trend_does_not_cross_long_gaps_or_series_boundaries(spark, land):
    spans = [("A", "2010-01", 2.0), ("A", "2012-07", 900.0), ("B", "2014-07", 30.0)]
    rows = [
        b.approval(m, value, region=r)
        for r, start, value in spans
        for m in b.months(start, 24)
    ]
    result = JOBS["seasonal_adjustment"](spark, land(approvals_obs=rows)).toPandas()
    assert len(result) == len(rows)
    assert result.trend.to_numpy() == pytest.approx(result.obs_value.to_numpy())
