"""Compare the general-purpose operators with brute-force implementations in plain Python."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.odd_rows import CODES, RULES
from tests.support import at, collect_row_counts, settings
from vitalsheets.operators import joins
from vitalsheets.operators.as_of import get_latest_events
from vitalsheets.operators.frames import create_constant_table
from vitalsheets.operators.graphs import (
    find_ancestors,
    connected_components,
    find_roots,
)
from vitalsheets.operators.joins import skew_join, with_group_totals
from vitalsheets.operators.ordering import number_rows
from vitalsheets.operators.rules import match_rules
from vitalsheets.operators.spans import FEW_DAYS, aggregate_covering_spans
from vitalsheets.operators.spelling import (
    MAX_LENGTH_FOR_DELETIONS,
    find_similar_spellings,
)


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def table(spark):
    return lambda rows, schema: create_constant_table(spark, rows, schema).repartition(
        3
    )


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_match_rules_returns_one_match_per_row_and_group(table, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    predicates = {
        "exact": lambda code, lo, hi: code == lo,
        "prefix": lambda code, lo, hi: code.startswith(lo),
        "range": lambda code, lo, hi: hi and lo <= code < hi,
    }
    expected = {
        (code, group)
        for code in filter(None, CODES)
        for group, op, lo, hi in RULES
        if op in predicates and predicates[op](code, lo, hi)
    }
    codes_df = table([(code,) for code in CODES], "mkb string")
    rules_df = table(RULES, "report_id string, op string, lo string, hi string")
    assert collect_row_counts(match_rules(codes_df, rules_df)) == Counter(expected)


def test_covering_spans_handle_keys_with_few_and_many_days(table, draw):
    def to_date(offset):
        return None if offset is None else date(1969, 12, 1) + timedelta(days=offset)

    offsets_by_key = {
        1: [5],
        2: draw.sample(range(300), FEW_DAYS),
        3: range(FEW_DAYS + 1),
        4: range(32),
        5: range(33),
        6: draw.sample(range(300), 120),
        None: [5],
    }
    queries = [
        (key, to_date(offset))
        for key, offsets in offsets_by_key.items()
        for offset in offsets
    ]
    bounds = [None, None, None, *range(-2, 36), *range(36, 310, 9)]
    spans = [
        (
            key,
            to_date(draw.choice(bounds)),
            to_date(draw.choice(bounds)),
            draw.choice(["x", None]),
            1,
        )
        for key in offsets_by_key
        for _ in range(80)
    ]
    expected = Counter(
        (key, day, tag)
        for key, day in queries
        for span_key, first, last, tag, _ in spans
        if key is not None
        and key == span_key
        and (first or day) <= day <= (last or day)
    )
    result_df = aggregate_covering_spans(
        table([*queries, *queries, (1, None)], "key int, day date"),
        table(spans, "key int, first_day date, last_day date, tag string, n int"),
        ["key"],
        {"n": F.sum},
        by=["tag"],
    )
    assert collect_row_counts(result_df) == Counter(
        (*group, count) for group, count in expected.items()
    )


def test_returns_latest_event_at_or_before_each_timestamp(table, draw):
    times = [at("2024-01-01") + timedelta(hours=8 * step) for step in range(30)] + [
        None
    ]
    keys = [1, 1, 1, 2, 3, None]
    queries = [(draw.choice(keys), draw.choice(times)) for _ in range(120)]
    events = [(draw.choice(keys), draw.choice(times), number) for number in range(40)]
    expected = {}
    for key, as_of in filter(all, queries):
        prior_events = [
            (time, n)
            for event_key, time, n in events
            if event_key == key and time and time <= as_of
        ]
        if prior_events:
            expected[key, as_of] = max(prior_events)[1]
    result_df = get_latest_events(
        table(queries, "key int, at timestamp_ntz"),
        table(events, "key int, at timestamp_ntz, number int"),
        ["key"],
    )
    assert collect_row_counts(result_df, "key", "at", "event.number") == Counter(
        (*k, n) for k, n in expected.items()
    )


def test_numbers_rows_within_groups_across_partitions(spark, table, draw):
    rows = [
        (draw.choice(["hot", "hot", "hot", "a", "", None]), number)
        for number in range(600)
    ]
    groups = defaultdict(list)
    for group, number in reversed(rows):
        groups[group].append(number)
    expected = [
        (group, number, row_number, len(numbers))
        for group, numbers in groups.items()
        for row_number, number in enumerate(numbers, start=1)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = number_rows(
            table(rows, "g string, n int"), [F.desc("n")], within=["g"]
        )
        assert collect_row_counts(result_df) == Counter(expected)


def test_group_totals_treat_null_as_a_key(table):
    df = table([(1, "a"), (2, "a"), (3, None), (4, None), (5, "b")], "id int, g string")
    totals = {"total": F.sum("id")}
    result_df = with_group_totals(
        df, ["g"], totals, spread_by="id", having=F.col("total") != 5
    )
    assert collect_row_counts(result_df, "id", "total") == Counter(
        [(1, 3), (2, 3), (3, 7), (4, 7)]
    )


def test_skew_join_rejects_mismatched_key_types(table):
    with pytest.raises(TypeError):
        skew_join(table([(1,)], "key int"), table([(1,)], "key bigint"), ["key"])


def test_find_roots_handles_long_chains_branches_and_cycles(table):
    chain = {node: node - 1 for node in range(1, 71)}
    branches = {100: 35, 101: 35, 102: 101}
    cycles = {200: 201, 201: 200, 202: 200, 300: 301, 301: 302, 302: 300}
    edges_df = table(
        {**chain, **branches, **cycles}.items(), "node bigint, parent bigint"
    )
    expected = [
        *((node, 0, node) for node in chain),
        *((100, 0, 36), (101, 0, 36), (102, 0, 37)),
        *((node, None, None) for node in cycles),
    ]
    assert collect_row_counts(find_roots(edges_df)) == Counter(expected)


def test_find_ancestors_returns_distinct_pairs_with_cycles(table):
    parents = {
        **{node: node - 1 for node in range(1, 12)},
        20: 21,
        21: 22,
        22: 20,
        23: 20,
        30: 30,
    }
    expected = set()
    for start in parents:
        node = start
        while node in parents and (start, parents[node]) not in expected:
            node = parents[node]
            expected.add((start, node))
    assert collect_row_counts(
        find_ancestors(table(parents.items(), "node bigint, parent bigint"))
    ) == Counter(expected)


def test_connected_components_of_path_star_and_triangle(table, draw):
    path = draw.sample(range(100, 200), 100)
    star = [(0, leaf) for leaf in range(1, 50)]
    edges = [*pairwise(path), *star, (70, 71), (71, 72), (72, 70), (71, 70), (80, 80)]
    members = defaultdict(list)
    for node, component in sorted(
        collect_row_counts(connected_components(table(edges, "a bigint, b bigint")))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [list(range(50)), [70, 71, 72], sorted(path)]


def test_similar_spellings_of_short_and_long_texts(table, draw):
    texts = set()
    for length in (
        1,
        3,
        8,
        MAX_LENGTH_FOR_DELETIONS - 1,
        MAX_LENGTH_FOR_DELETIONS + 1,
        61,
    ):
        original = "".join(draw.choices("абв😀", k=length))
        for _ in range(20):
            text = original
            for _ in range(draw.randint(0, 2)):
                index = draw.randint(0, len(text))
                text = (
                    text[:index]
                    + draw.choice(["", "а", "ё"])
                    + text[index + draw.randint(0, 1) :]
                )
            texts.add(text)
    distances = (
        (a, b, _edit_distance(a, b)) for a, b in combinations(sorted(texts), 2)
    )
    expected = [(1, a, b, distance) for a, b, distance in distances if distance <= 2]
    spellings_df = table(
        [*((1, text) for text in texts), (2, min(texts))], "block int, text string"
    )
    assert collect_row_counts(
        find_similar_spellings(spellings_df, ["block"])
    ) == Counter(expected)


def _edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, start=1):
        previous, costs = costs, [row]
        for column, char_b in enumerate(b):
            costs.append(
                min(
                    previous[column] + (char_a != char_b),
                    previous[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
