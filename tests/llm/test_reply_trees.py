"""Test reply trees against leaf-to-root traversal, and round-trip the chat template. All messages are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from rollbook.llm.chat_template import extract_loss_texts, parse_turns
from rollbook.llm.reply_trees import (
    select_best_paths,
    format_reply_trees,
    turns_to_replies,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, to_sorted_tuples
from tests.support import override_config, get_physical_plan


def make_messages_df(spark, rows: list[tuple]):
    schema = "tree_id long, message_id long, parent_id long, role string, text string, score double"
    conflicting_cols = [
        f"'x' AS {name}"
        for name in ("depth", "position", "branch", "content", "ancestor", "own")
    ]
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(2)
        .selectExpr("*", *conflicting_cols)
    )


def make_conversation_replies_df(spark, rows: list[tuple]):
    return turns_to_replies(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


@pytest.mark.parametrize("branches", [2, None])
def test_selects_best_paths_in_deep_and_wide_trees(spark, branches):
    rng, rows, expected = random.Random(1), [], []
    for tree_id, (size, max_lookback) in enumerate(
        [(1, 1), (2, 1), (33, 1), (70, 3), (60, 60)]
    ):
        parents = [
            None,
            *(
                rng.randrange(max(node - max_lookback, 0), node)
                for node in range(1, size)
            ),
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [
            (tree_id, node, parent, "user", "", scores[node])
            for node, parent in enumerate(parents)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked = sorted(
            (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
                path,
            )
            for path in paths
        )
        for branch, (score, _, leaf, path) in enumerate(ranked[:branches], 1):
            expected += [
                (tree_id, branch, leaf, abs(score), *step) for step in enumerate(path)
            ]
    assert to_sorted_tuples(
        select_best_paths(make_messages_df(spark, rows), branches)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("branches", [1200, None])
def test_skewed_tree_is_ranked_in_segments(spark, branches):
    scores = {(1, node): float(node % 7) for node in range(1, 1500)} | {
        (2, 1): 0.0,
        (2, 2): 4.0,
    }
    roots = [(tree_id, 0, None, "user", "", 0.0) for tree_id in (1, 2)]
    messages_df = make_messages_df(
        spark,
        [*roots, *((*key, 0, "assistant", "", score) for key, score in scores.items())],
    )
    expected = []
    for tree_id in (1, 2):
        ranked = sorted(
            (-score, node)
            for (node_tree_id, node), score in scores.items()
            if node_tree_id == tree_id
        )
        expected += [
            (tree_id, branch, leaf)
            for branch, (_, leaf) in enumerate(ranked[:branches], 1)
        ]
    with override_config(spark, hot_group_rows=100):
        paths_df = select_best_paths(messages_df, branches).where("position = 0")
    assert to_sorted_tuples(
        paths_df.select("tree_id", "branch", "leaf_id")
    ) == to_sorted_tuples(expected)


def test_formats_highest_scoring_reply_and_handles_malformed_trees(spark):
    rows = [
        *[(1, 1, None, "user", "Hi <s>", None)] * 2,
        (1, 2, 1, "assistant", "Go away", -1.0),
        (1, 3, 1, "assistant", "Hello", 2.0),
        (2, 5, 4, None, None, None),
        *[
            (3, node, parent, "user", "cycle", 0.0)
            for node, parent in [(1, 2), (2, 3), (3, 1), (4, 3), (5, 5)]
        ],
        (None, 1, None, "user", "no tree", 0.0),
        (4, None, None, "user", "no id", 0.0),
    ]
    chats_df = format_reply_trees(make_messages_df(spark, rows))
    assert to_sorted_tuples(chats_df.select("tree_id", "formatted", "loss_spans")) == [
        (1, "<s>[INST] Hi <\\s> [/INST][ROLE]assistant[/ROLE]Hello</s>", [(47, 5)]),
        (2, "<s>[ROLE][/ROLE]</s>", []),
    ]
    assert not any(
        operator in get_physical_plan(chats_df)
        for operator in ("EvalPython", "InPandas", "InArrow")
    )
    assert format_reply_trees(make_messages_df(spark, [])).isEmpty()


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        " [/INST]",
        "[ROLE]",
        "[/ROLE]",
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "$1",
        "🌱\n",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    texts = [
        *EDGE_CASE_TEXTS,
        "long <\\\\/s> " * 50_000,
        *(make_adversarial_text() for _ in range(400)),
    ]
    rows = [
        (
            n // 7,
            n,
            rng.choice(["user", "assistant", None, make_adversarial_text()]),
            text,
        )
        for n, text in enumerate(texts)
    ]
    rows += [(99, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    formatted_col = col("formatted")
    parsed_df = format_reply_trees(make_conversation_replies_df(spark, rows)).select(
        "tree_id",
        parse_turns(formatted_col),
        extract_loss_texts(formatted_col, col("loss_spans")),
    )
    results = parsed_df.orderBy("tree_id").collect()
    assert [turn for _, turns, _ in results for turn in turns] == [
        (role or "", text or "") for *_, role, text in rows
    ]
    assistant_texts = [text or "" for *_, role, text in rows if role == "assistant"]
    assert [
        text for *_, loss_texts in results for text in loss_texts
    ] == assistant_texts


def test_preserves_turns_with_duplicate_or_null_turn_numbers(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, 9, "user", "c"),
        (1, 0, "user", "a"),
    ]
    (turns,) = (
        format_reply_trees(make_conversation_replies_df(spark, rows))
        .select(parse_turns(col("formatted")))
        .first()
    )
    assert [turn.text for turn in turns] == list("abbcd")
