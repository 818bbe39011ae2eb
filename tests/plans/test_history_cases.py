"""Test edge cases of the customer history and clustering jobs against hand-computed results."""

from datetime import date

from selfsame.plans.clusters.families import persistent_customer_ids
from selfsame.plans.clusters.identity import (
    CUSTOMER_CLUSTERS,
    cluster_link_paths,
    cluster_weak_links,
    golden_records,
    identity_clusters,
)
from selfsame.plans.history.cohorts import customer_cohort_retention
from selfsame.plans.history.logins import user_address_history, user_customer_crosswalk
from selfsame.plans.history.snapshots import (
    IDENTITY_HISTORY,
    customer_id_crosswalk,
    identity_validity_periods,
    snapshot_changes,
)
from tests.support import listed, collect_as_dict
from tests.tables import (
    make_account,
    utc_time,
    make_contact,
    make_customer,
    make_detail,
    make_location,
    make_people,
)

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))

# Customers 1 and 2 share a name; 2, 3 and 5 share an email; 3 and 4 share a name.
CHAINED_CUSTOMERS = [
    make_customer(1, "A", "a@x"),
    make_customer(2, "A", "b@x"),
    make_customer(3, "B", "b@x"),
    make_customer(4, "B", ""),
]
CHAINED_CUSTOMERS += [make_customer(5, None, "b@x"), make_customer(6, "C", "")]


def make_detail_on_line(customer_id, record_date, line_no):
    return make_detail(
        customer_id, record_date=record_date, dl_filename="old.csv", dl_line_no=line_no
    )


def test_reappearing_identity_has_two_validity_periods_and_null_differs_from_empty(
    spark, landing, target
):
    snapshots = [(4, JAN, ""), (2, JAN, ""), (2, FEB, None), (9, MAR, "")]
    rows = [
        make_customer(customer_id, email=email, record_date=day)
        for customer_id, day, email in snapshots
    ]
    source = landing.land(published_customers=rows)
    expected_changes = [
        (FEB, "added", 2, None),
        (FEB, "removed", 2, ""),
        (MAR, "added", 9, ""),
        (MAR, "removed", 2, None),
    ]
    columns = ("record_date", "change_type", "customer_id", "std_email_id")
    assert listed(snapshot_changes(spark, source), *columns) == expected_changes

    identity_validity_periods(spark, source, target.name)
    expected_periods = [
        (None, FEB, MAR, False, 1),
        ("", JAN, FEB, False, 1),
        ("", MAR, None, True, 1),
    ]
    assert [
        row[6:] for row in listed(target.read(IDENTITY_HISTORY))
    ] == expected_periods


def test_crosswalk_detects_id_splits_and_merges_from_source_lines(spark, landing):
    id_mappings = [
        (1, 11, 1),
        (2, 12, 2),
        (2, 13, 3),
        (3, 14, 4),
        (4, 14, 5),
        (5, 15, None),
    ]
    details = [
        row
        for old_id, new_id, line in id_mappings
        for row in (
            make_detail_on_line(old_id, JAN, line),
            make_detail_on_line(new_id, FEB, line),
        )
    ]
    crosswalk_df = customer_id_crosswalk(
        spark, landing.land(published_details=details * 2)
    )
    expected_relations = ["one_to_one", "split", "split", "merge", "merge"]
    assert [row[2:] for row in listed(crosswalk_df)] == [
        (*mapping[:2], 1, relation)
        for mapping, relation in zip(id_mappings, expected_relations)
    ]


def test_persistent_ids_link_on_source_line_and_identity_but_not_customer_id(
    spark, landing
):
    rows = [(JAN, 7, "A"), (FEB, 1, "B"), (FEB, 7, "C"), (MAR, 2, "B")]
    source = landing.land(
        published_customers=[
            make_customer(customer_id, name, record_date=day)
            for day, customer_id, name in rows
        ],
        published_details=[
            make_detail_on_line(7, JAN, 1),
            make_detail_on_line(1, FEB, 1),
            make_detail_on_line(7, JAN, None),
            make_detail_on_line(7, FEB, None),
        ],
    )
    expected = [(JAN, 7, 3), (JAN, 7, 3), (FEB, 7, 1), (JAN, 7, 3)]
    assert [
        row[2:] for row in listed(persistent_customer_ids(spark, source))
    ] == expected


def test_returning_to_address_starts_new_period_and_timestamp_ties_use_min_address(
    spark, landing
):
    observations = [(1, "A"), (2, "A"), (2, "B"), (3, "B"), (4, "A")]
    rows = [
        make_location(1, street, user_id=1, dl_file_timestamp=utc_time(1, day))
        for day, street in observations
    ]
    history_df = user_address_history(spark, landing.land(raw_location=rows))
    expected = [
        (utc_time(1, 1), utc_time(1, 3), "A", 2),
        (utc_time(1, 3), utc_time(1, 4), "B", 1),
        (utc_time(1, 4), None, "A", 1),
    ]
    assert (
        listed(history_df, "valid_from", "valid_to", "std_addr_lines", "sighting_count")
        == expected
    )


def test_login_with_invalid_name_maps_to_email_only_customer(spark, landing):
    landing.land(**make_people("ann", "ann", "", user_id=1))
    crosswalk_df = user_customer_crosswalk(
        spark, landing.land(**make_people("ann", first_line=4, user_id=2))
    )
    columns = (
        "user_id",
        "std_fname",
        "record_count",
        "customers_of_user",
        "users_of_customer",
    )
    assert listed(crosswalk_df, *columns) == [
        (1, None, 1, 2, 1),
        (1, "ANN", 2, 2, 2),
        (2, "ANN", 1, 1, 2),
    ]


def test_cohorts_start_on_monday_utc_and_exclude_records_with_only_a_shared_email(
    spark, landing
):
    sunday = utc_time(1, 7, 23, 59)
    monday = utc_time(1, 8)
    visits = [("a", sunday, "WEB"), ("a", monday, "WEB"), ("b", sunday, "WEB")]
    visits += [("c", monday, "WEB"), ("c", monday, "APP")]
    personal_contacts = [
        make_contact(1, f"{user}@x", dl_file_timestamp=timestamp, dl_file_prefix=system)
        for user, timestamp, system in visits
    ]
    source = landing.land(
        raw_contact=personal_contacts
        + [make_contact(line, "till@x") for line in range(7)],
        raw_account=[
            make_account(line, last=name) for line, name in enumerate("ABCDEF")
        ],
        raw_location=[make_location(line) for line in range(6)],
    )
    first_week = date(2024, 1, 1)
    second_week = date(2024, 1, 8)
    assert listed(customer_cohort_retention(spark, source)) == [
        (first_week, "WEB", first_week, 2, 2, 0, 1.0),
        (first_week, "WEB", second_week, 2, 1, 0, 0.5),
        (second_week, "APP", second_week, 1, 1, 1, 1.0),
        (second_week, "WEB", second_week, 6, 6, 0, 1.0),
    ]


def test_email_links_customers_with_at_most_five_surnames(spark, landing):
    rows = [
        make_customer(
            customer_id,
            email="five@x" if customer_id < 5 else "six@x",
            std_lname=str(customer_id),
        )
        for customer_id in range(11)
    ]
    clusters_df = identity_clusters(spark, landing.land(published_customers=rows))
    assert collect_as_dict(clusters_df, "customer_id", "cluster_id") == {
        customer_id: 0 if customer_id < 5 else customer_id for customer_id in range(11)
    }


def test_chained_cluster_reports_link_paths_and_bridging_email_as_weak_link(
    spark, landing
):
    source = landing.land(published_customers=CHAINED_CUSTOMERS)
    expected_steps = [
        (0, None, None),
        (1, 1, "name_post_code"),
        (2, 2, "email"),
        (3, 3, "name_post_code"),
        (2, 2, "email"),
    ]
    assert [row[3:] for row in listed(cluster_link_paths(spark, source))] == [
        *expected_steps,
        (0, None, None),
    ]
    assert listed(cluster_weak_links(spark, source)) == [(JAN, "b@x", 1, 5, 3, 2)]


def test_golden_records_use_highest_weight_values_and_map_members_to_clusters(
    spark, landing, target
):
    source = landing.land(
        published_customers=CHAINED_CUSTOMERS,
        published_details=[make_detail(customer_id) for customer_id in (1, 3, 4, 4)],
    )
    golden_df = golden_records(spark, source, target.name)
    columns = ("cluster_id", "cluster_size", "detail_rows", "std_fname", "std_email_id")
    assert listed(golden_df, *columns) == [(1, 5, 4, "B", "a@x"), (6, 1, 0, "C", None)]
    assert listed(target.read(CUSTOMER_CLUSTERS)) == [
        (JAN, customer_id, 1 if customer_id < 6 else 6) for customer_id in range(1, 7)
    ]
