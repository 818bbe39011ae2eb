"""Test approximate aggregates and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product
from pathlib import Path

from selfsame.model import STD_EMAIL
from selfsame.plans.quality.published import review_sample
from selfsame.plans.sketches import estimates
from tests.support import to_multiset, listed, collect_as_dict, run_reference_sql
from tests.tables import make_account, make_detail, read_rows


def test_approx_distinct_emails_are_within_tolerance_and_match_stored_sketches(
    spark, samples, target
):
    source = str(samples / "sf0.1")
    emails_by_scope = defaultdict(list)
    email_matches = run_reference_sql(source, "email_match")
    for prefix, timestamp, *email in listed(
        email_matches, "dl_file_prefix", "dl_file_timestamp", *STD_EMAIL
    ):
        if prefix is not None and timestamp is not None:
            month = timestamp.date().replace(day=1)
            for scope in (
                ("source_month", prefix, month),
                ("source", prefix, None),
                ("month", None, month),
            ):
                emails_by_scope[scope].append(tuple(email))
            emails_by_scope["all", None, None].append(tuple(email))

    actual = listed(estimates.approx_distinct_emails(spark, source, target.name))
    assert {row[:3]: row[3] for row in actual} == {
        scope: len(rows) for scope, rows in emails_by_scope.items()
    }
    for *scope, _, estimate in actual:
        exact = len(set(emails_by_scope[tuple(scope)]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert (
        listed(estimates.merge_email_sketches(target.read(estimates.EMAIL_SKETCHES)))
        == actual
    )


def test_approx_group_size_quantiles_are_within_rank_error(spark, source):
    groups_by_kind = {
        kind: run_reference_sql(source, job.__name__)
        for kind, job in estimates.GROUP_KINDS.items()
    }
    sizes = {
        kind: sorted(groups["row_count"].to_pylist())
        for kind, groups in groups_by_kind.items()
    }
    actual = listed(estimates.approx_group_size_quantiles(spark, source))
    assert [row[:2] for row in actual] == sorted(product(sizes, estimates.PERMILLES))
    for kind, permille, size, groups, max_size in actual:
        assert (groups, max_size) == (len(sizes[kind]), sizes[kind][-1])
        ranks = range(
            bisect_left(sizes[kind], size) + 1, bisect_right(sizes[kind], size) + 1
        )
        assert (
            min(abs(rank - groups * permille / 1000) for rank in ranks)
            <= 1 + groups / 2000
        )


def test_detects_hot_key_when_cardinality_exceeds_counter_capacity(spark, landing):
    surnames = ["Hot" if i % 200 == 0 else f"Rare{i}" for i in range(20_000)]
    source = landing.land(
        raw_account=[
            make_account(1, last=surname) for surname in (*surnames, " ", None)
        ]
    )
    assert listed(estimates.approx_hot_match_keys(spark, source)) == [
        ("last_name", "HOT", 100, 20_000)
    ]


def test_known_email_filter_has_no_false_negatives_and_few_false_positives(
    spark, source, target
):
    known_emails = {
        row["std_email_id"] for row in read_rows(Path(source))["published_customers"]
    }
    incoming_counts = {
        "@".join(parts): count
        for parts, count in to_multiset(
            run_reference_sql(source, "email_match"), *STD_EMAIL
        ).items()
    }
    result = estimates.approx_known_email_screen(spark, source, target.name).toArrow()
    assert collect_as_dict(result, "std_email_id", "row_count") == incoming_counts
    positives = {
        email
        for email, maybe_known in listed(result, "std_email_id", "maybe_known")
        if maybe_known
    }
    assert positives >= known_emails & incoming_counts.keys()
    assert (
        len(positives - known_emails)
        <= len(incoming_counts.keys() - known_emails) / 100 + 5
    )
    assert target.exists(estimates.KNOWN_EMAIL_FILTER)


def test_review_sample_is_stratified_uniform_and_deterministic(spark, landing):
    details = (
        [make_detail(customer_id) for customer_id in range(1000)]
        + [make_detail(2000)] * 4
        + [make_detail(3000), make_detail(3001)] * 5
    )
    source = landing.land(published_details=details)
    sample = review_sample(spark, source).toArrow()
    expected_strata = {
        ("single", 1, 1000, 10.0): 100,
        ("few", 4, 1, 1.0): 1,
        ("many", 5, 2, 1.0): 2,
    }
    assert (
        to_multiset(sample, "size_band", "detail_rows", "stratum_size", "weight")
        == expected_strata
    )
    singleton_ids_by_draw = {
        draw: customer_id
        for draw, customer_id in listed(sample, "draw_no", "customer_id")
        if customer_id < 1000
    }
    assert sorted(singleton_ids_by_draw) == list(range(1, 101))
    assert 400 < sum(singleton_ids_by_draw.values()) / 100 < 600
    assert (
        to_multiset(review_sample(spark, source))
        == to_multiset(sample)
        != to_multiset(review_sample(spark, source, seed=1))
    )
