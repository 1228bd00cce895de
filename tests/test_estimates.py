"""Tests comparing approximations, samples and model fits with exact computations on the same rows."""

from datetime import timedelta

import numpy as np
import pytest

from stayweave import rules
from stayweave.plans.learning.queries import learn_service_weights
from stayweave.plans.matching.labels import sample_unjudged_links
from stayweave.plans.matching.queries import sample_links_for_review
from stayweave.plans.pricing import providers, queries
from stayweave.sources.raw import Sources
from tests import tables
from tests.support import query, collect_sorted_rows


def test_approx_price_quantiles_are_observed_values_within_rank_tolerance(
    spark, odd_dir
):
    groups = query(
        odd_dir,
        """SELECT province_id, price_date, list(final_amount_min)
           FROM ${valid_prices} JOIN ${located_listings} USING (domain_id, domain_hotel_id)
           GROUP BY ALL ORDER BY ALL""",
    )
    estimates = collect_sorted_rows(queries.approx_price_quantiles(spark, odd_dir))
    assert [row[:3] for row in estimates] == [
        (*group[:2], len(group[2])) for group in groups
    ]
    for row, (_, _, amounts) in zip(estimates, groups):
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            assert estimate in amounts
            assert np.mean(np.less(amounts, estimate)) <= quantile + 0.01
            assert np.mean(np.less_equal(amounts, estimate)) >= quantile - 0.01


def test_approx_priced_listing_counts_are_within_five_percent(spark, tmp_path):
    keys_by_day = {
        day: range(day * 2000, day * 2000 + 9000) for day in (4, 5, 10, 11, 12)
    }
    valid_rows = [
        tables.price((1, key), 5.0, night=day)
        for day, keys in keys_by_day.items()
        for key in keys
    ]
    invalid_rows = [
        tables.price((1, None), 5.0, night=4),
        tables.price((1, 1), 0.0, night=6),
    ]
    source_dir = tables.write(tmp_path, {"prices": 2 * valid_rows + invalid_rows})
    estimates = collect_sorted_rows(queries.approx_priced_listings(spark, source_dir))
    assert [(row[1].day, row[2]) for row in estimates] == [
        (day, 18000) for day in keys_by_day
    ]
    for _, price_date, _, daily_count, weekly_count in estimates:
        window_days = ((price_date - timedelta(offset)).day for offset in range(7))
        weekly_keys = {key for day in window_days for key in keys_by_day.get(day, ())}
        assert (daily_count, weekly_count) == pytest.approx(
            (9000, len(weekly_keys)), rel=0.05
        )


def test_provider_effects_match_full_least_squares_fit(spark, odd_dir):
    observations = query(
        odd_dir,
        """SELECT master_id || price_date AS night, domain_id, ln(price)
           FROM ${nightly_provider_prices} QUALIFY count(*) OVER (PARTITION BY night) > 1""",
    )
    hotel_nights, provider_ids, log_prices = map(np.array, zip(*observations))
    unique_ids, counts = np.unique(provider_ids, return_counts=True)
    design_matrix = np.hstack(
        [
            provider_ids[:, None] == unique_ids,
            hotel_nights[:, None] == np.unique(hotel_nights),
        ]
    )
    effects = np.linalg.lstsq(design_matrix.astype(float), log_prices)[0][
        : len(unique_ids)
    ]
    expected = np.column_stack([unique_ids, counts, np.exp(effects - effects.mean())])
    np.testing.assert_allclose(
        collect_sorted_rows(queries.provider_price_effects(spark, odd_dir)), expected
    )


def test_provider_effects_are_centered_within_each_connected_component(make_sources):
    offers = {
        1: ("Sen", 100.0),
        2: ("Sen", 400.0),
        3: ("Mai", 10.0),
        4: ("Mai", 90.0),
        5: ("Lan", 7.0),
    }
    sources = make_sources(
        provinces=tables.PROVINCES,
        masters=[tables.master(name, name) for name in ("Sen", "Mai", "Lan")],
        listings=[
            tables.listing(str(n), (n, 1), name) for n, (name, _) in offers.items()
        ],
        prices=[tables.price((n, 1), amount) for n, (_, amount) in offers.items()],
    )
    factors = dict(
        collect_sorted_rows(
            providers.estimate_price_effects(sources), "domain_id", "price_factor"
        )
    )
    assert factors == pytest.approx({1: 1 / 2, 2: 2, 3: 1 / 3, 4: 3})
    assert collect_sorted_rows(providers.estimate_price_effects(make_sources())) == []


def test_service_weights_match_augmented_least_squares_fit(spark, odd_dir):
    observations = np.array(
        query(
            odd_dir,
            """SELECT 1, inputs.* EXCLUDE (hotel_id), overall_score
               FROM ${located_listings} JOIN ${replace_sentinels} inputs USING (hotel_id)
               JOIN ${service_score} USING (hotel_id)
               WHERE isfinite(overall_score + scoreservice) AND overall_score > 0 AND overall_score <= 10""",
        )
    )
    augmented = np.vstack([observations, np.eye(8)[1:7]])
    orthogonal, triangular = np.linalg.qr(augmented[:, :7])
    weights = np.linalg.solve(triangular, orthogonal.T @ augmented[:, 7])
    fitted = collect_sorted_rows(learn_service_weights(spark, odd_dir))
    expected = dict(zip(("intercept", *rules.SERVICE_INPUTS), weights))
    assert {term: weight for term, weight, _ in fitted} == pytest.approx(
        expected, abs=1e-5
    )
    assert {n_listings for *_, n_listings in fitted} == {len(observations)}


def test_stratified_sample_has_exact_sizes_and_depends_only_on_rows_and_seed(
    spark, odd_dir
):
    strata = query(
        odd_dir,
        """SELECT domain_id, method, list((domain_hotel_id, master_id))
           FROM ${best_master_per_listing}
           ANTI JOIN ${verdicts} USING (master_id, domain_id, domain_hotel_id)
           WHERE master_id IS NOT NULL GROUP BY ALL""",
    )
    sample = collect_sorted_rows(sample_links_for_review(spark, odd_dir))
    assert len(sample) == sum(min(20, len(links)) for *_, links in strata)
    for domain_id, method, links in strata:
        sampled_links = {
            (domain_id, *link, method, len(links)) for link in links
        } & set(sample)
        assert len(sampled_links) == min(20, len(links))
    sources = Sources.from_files(spark, odd_dir)
    shuffled = sources.replacing(listings=sources.listings.repartition(5, "name"))
    assert collect_sorted_rows(sample_unjudged_links(shuffled, 20, seed=42)) == sample
    assert collect_sorted_rows(sample_unjudged_links(sources, 20, seed=43)) != sample
