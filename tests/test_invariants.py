"""Properties that must hold whatever the data: partitioning does not
change answers, and related jobs agree with each other."""

from __future__ import annotations

import pytest

from logweave.operators import people, tokens
from logweave.operators.aggregates import count_names_containing
from logweave.plans import text
from logweave.sources.tables import read_table
from tests.helpers import bag


@pytest.mark.parametrize("parts", [1, 7])
def test_answers_survive_repartitioning(spark, odd, parts):
    docs = read_table(spark, odd, "person_lines")
    base = people.typed_people(docs)
    moved = people.typed_people(docs.repartition(parts))
    assert bag(count_names_containing(spark, moved).collect()) == \
        bag(count_names_containing(spark, base).collect())
    assert bag(people.conditional_fold(moved).collect()) == bag(people.conditional_fold(base).collect())
    assert bag(people.count_equal(moved).collect()) == bag(people.count_equal(base).collect())
    lines = read_table(spark, odd, "text_lines")
    assert bag(tokens.word_count(tokens.tokenize(lines.repartition(parts))).collect()) == \
        bag(text.word_count_batch(spark, odd).collect())
