"""Operator results must not depend on input partitioning or task failures."""

import pytest

from candlemill.llm.exact_dedup import exact_duplicate_groups
from candlemill.llm.line_dedup import remove_repeated_lines
from candlemill.llm.near_dedup import near_duplicate_classes
from candlemill.llm.substring_dedup import remove_repeated_passages
from candlemill.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import documents, replace_random_words, assign_ids, generate_text
from tests.test_lost_executors import fail_first_task_attempt


@pytest.mark.parametrize(
    "operator",
    [
        exact_duplicate_groups,
        near_duplicate_classes,
        remove_repeated_lines,
        remove_repeated_passages,
        remove_repeated_bytes,
    ],
)
def test_results_are_independent_of_partitioning_and_task_retries(spark, operator):
    texts = assign_ids(
        [
            replace_random_words(generate_text(seed % 5, 200), seed, seed % 3)
            for seed in range(40)
        ]
    )
    baseline_df = documents(spark, texts, 1)
    flaky_df = fail_first_task_attempt(documents(spark, texts, 5))
    assert sorted(operator(flaky_df).collect()) == sorted(
        operator(baseline_df).collect()
    )
