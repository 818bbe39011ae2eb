import pytest

from selfsame.llm import corpus
from selfsame.llm.dedup.exact import find_exact_copies
from selfsame.llm.dedup.lines import repeated_units
from tests.llm.corpora import make_documents, generate_prose
from tests.test_scale import get_shuffle_write_bytes


@pytest.mark.parametrize("operator", [find_exact_copies, repeated_units])
def test_peak_shuffle_write_is_a_fraction_of_total(spark, monkeypatch, operator):
    def spy_as_table(df, as_table=corpus.as_table):
        bytes_before = get_shuffle_write_bytes(spark)
        result = as_table(df)
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
        return result

    shuffle_bytes = []
    monkeypatch.setattr(corpus, "as_table", spy_as_table)
    operator(
        make_documents(spark, [generate_prose(seed % 590, 500) for seed in range(600)])
    )
    assert max(shuffle_bytes) < 0.35 * sum(shuffle_bytes)
