import math
from collections import Counter

import numpy as np
import pytest

from earshot.llm.mixing import mix_sources, poisson_cdf_table, compute_sampling_rates
from tests.llm.corpus import to_multiset, documents, edge_case_rows


@pytest.fixture
def uneven(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 20000 THEN 'books' END AS source"
    )
    return spark.range(21_000).selectExpr(
        "id AS doc_id", "'123456789' AS text", source_expr
    )


@pytest.mark.parametrize("rate", [1e-6, 0.3, 1, 17.5, 900, 250_000])
def test_cdf_table_matches_poisson_distribution(rate):
    min_count, cdf = poisson_cdf_table(rate)
    pmf = [
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        for k in range(min_count, min_count + len(cdf) + 1)
    ]
    assert np.diff([0, *cdf, 1]) == pytest.approx(pmf, abs=1e-9)


def test_sampling_rates_use_temperature_or_explicit_weights(uneven):
    def collect_rates(**options):
        return dict(
            compute_sampling_rates(uneven, **options).select("source", "rate").collect()
        )

    assert collect_rates() == pytest.approx({"web": 0.75, "books": 1.5, None: 3})
    weights = {"books": 2, None: 1, "absent": 5}
    assert collect_rates(weights=weights, epochs=2) == pytest.approx(
        {"web": 0, "books": 7, None: 14}
    )
    with pytest.raises(ValueError):
        collect_rates(weights={"web": -1})


def test_mix_meets_targets_with_poisson_counts_in_shuffled_order(uneven):
    mixed_rows = mix_sources(uneven, compute_sampling_rates(uneven)).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"web": 12_000, "books": 6000, None: 3000}, rel=0.06
    )
    copy_counts = np.bincount([row.doc_id for row in mixed_rows], minlength=21_000)
    assert copy_counts[16_000:20_000].var() == pytest.approx(1.5, rel=0.1)
    expected_copies = [
        (doc_id, copy_no)
        for doc_id, count in enumerate(copy_counts)
        for copy_no in range(count)
    ]
    assert sorted((row.doc_id, row.copy_no) for row in mixed_rows) == expected_copies
    assert (
        abs(
            np.corrcoef(range(len(mixed_rows)), [row.doc_id for row in mixed_rows])[
                0, 1
            ]
        )
        < 0.03
    )


def test_sampling_depends_on_seed_but_not_on_query_plan(uneven, configured):
    rates_df = compute_sampling_rates(uneven)
    baseline = to_multiset(mix_sources(uneven, rates_df).collect())
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            to_multiset(mix_sources(uneven.repartition(5), rates_df).collect())
            == baseline
        )
    assert to_multiset(mix_sources(uneven, rates_df, seed=1).collect()) != baseline


def test_samples_all_edge_case_rows_including_duplicates(spark, without_broadcasts):
    docs_df = documents(spark, edge_case_rows())
    mixed_df = mix_sources(
        docs_df, compute_sampling_rates(docs_df, temperature=1, epochs=15)
    )
    assert mixed_df.columns == docs_df.columns
    first_copies_df = mixed_df.filter("copy_no = 0").select("doc_id", "text", "_draw")
    assert to_multiset(first_copies_df.collect()) == to_multiset(
        (*row, "extra") for row in edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            documents(spark, []), compute_sampling_rates(documents(spark, []))
        ).collect()
        == []
    )
