import random

import pytest

from foldbook import settings
from foldbook.llm.components import connected_components
from tests.helpers import assert_same_rows, make_df


@pytest.mark.parametrize("task_rows", [4, 1000])
def test_finds_chain_and_star_components_with_joins_and_in_single_task(
    spark, configure, task_rows
):
    configure(settings.MIN_BLOCK_ROWS, task_rows)
    chain = random.Random(0).sample(range(-5, 15), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (7, 7),
        (300, 300),
        (400, None),
    ]
    expected = [(node, -5) for node in range(-4, 15)] + [
        (node, 100) for node in range(101, 201)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "node bigint, other bigint", *edges * 2)),
        expected,
    )
