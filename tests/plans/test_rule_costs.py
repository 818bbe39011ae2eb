from selfsame.plans.learning.rules import match_rule_evaluation
from tests.support import assert_matches_sql
from tests.tables import make_account, make_contact, make_location, make_review


def test_block_counts_are_exact_for_frequent_and_rare_values(spark, landing):
    # Synthetic data: each field has one value shared by at least a third of the records, plus rare values.
    lines = range(240)
    source = landing.land(
        raw_location=[
            make_location(line, f"{line % 2 and line % 50} High St")
            for line in lines
            if line % 11
        ],
        raw_account=[
            make_account(
                line, f"ann{line % 3 and line % 20}", f"lee{line % 2 and line % 30}"
            )
            for line in lines
        ],
        raw_contact=[
            make_contact(line, f"{line % 3 and line % 40}@mail.example")
            for line in lines
            if line % 7
        ],
        reviewed_pairs=[make_review(1, 2, 4, True)],
    )
    assert_matches_sql(
        match_rule_evaluation(spark, source), source, "match_rule_evaluation"
    )
