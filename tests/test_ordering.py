import random
from statistics import median

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators.ordering import (
    exact_median,
    add_row_numbers,
    add_quantile_scores,
    rank_descending,
)
from tests.comparison import assert_rows

_rng = random.Random(3)
TEAMS = ["hot", "hot", "b", "é", None]
ROWS = [
    (n, _rng.choice(TEAMS), _rng.choice([7, _rng.randrange(-90, 90)]))
    for n in range(600)
]
ROWS += [(600, "alone", 1), (601, "two", 1), (602, "two", 4)]


@pytest.fixture(autouse=True)
def several_ranges(settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "id long, team string, value long")


def get_team_values(team):
    return [value for _, row_team, value in ROWS if row_team == team]


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(rows, partitions):
    sorted_rows = sorted(ROWS, key=lambda row: (row[1] is not None, row[1], row[0]))
    numbered_df = add_row_numbers(
        rows.repartition(partitions), "no", ["team", "id"], first=2**33
    )
    assert_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=2**33)],
    )


def test_ties_share_rank_across_range_partitions(rows):
    expected = [
        (key, team, value, 1 + sum(other > value for other in get_team_values(team)))
        for key, team, value in ROWS
    ]
    assert_rows(rank_descending(rows, "value", {"rank": ["team"]}), expected)


def test_medians_are_exact(rows):
    teams = {team for _, team, _ in ROWS}
    assert_rows(
        exact_median(rows, "median", ["team"], "value"),
        [(team, median(get_team_values(team))) for team in teams],
    )


def test_quantile_scores_reflect_fraction_of_smaller_values(rows):
    def get_expected_score(row, col_index):
        return 1 + 5 * sum(other[col_index] < row[col_index] for other in ROWS) // len(
            ROWS
        )

    scored_df = add_quantile_scores(
        rows, {"by_id": col("id"), "by_value": col("value")}, levels=5
    )
    assert_rows(
        scored_df,
        [
            (*row, get_expected_score(row, 0), get_expected_score(row, 2))
            for row in ROWS
        ],
    )
