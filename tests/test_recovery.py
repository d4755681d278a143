"""Check recovery from executor loss: results must not depend on state stored only on an executor."""

from pyspark.sql import functions as F

from playledger.model.feeds import PLAY_POLLS
from playledger.model.tables import LISTENING_HISTORY
from playledger.operators import graph
from playledger.operators.ordering import with_global_row_number
from playledger.operators.plays import deduplicate_plays
from playledger.plans.history import HistoryLoadResult, merge_into_history
from playledger.scratch import cached
from tests.builders import make_timestamp, make_feed_df, make_df, item, make_response
from tests.compare import assert_same_rows, collect_sorted_rows


def test_merge_recomputes_cached_batch_after_executor_loss(spark, store, lose_executor):
    polls_df = make_feed_df(
        spark,
        PLAY_POLLS,
        *(
            make_response(
                n, items=[item(make_timestamp(n)), item(make_timestamp(n + 1))]
            )
            for n in range(9)
        )
    )
    with cached(deduplicate_plays(polls_df)) as plays_df:
        lose_executor()
        assert merge_into_history(plays_df, store) == HistoryLoadResult(10, 10, 10)
    lose_executor()
    assert collect_sorted_rows(store.read(LISTENING_HISTORY), "played_at_utc") == [
        (make_timestamp(n),) for n in range(10)
    ]


def test_global_row_numbers_survive_executor_loss(spark, lose_executor):
    numbered_df = with_global_row_number(spark.range(100), [F.desc("id")])
    lose_executor()
    assert collect_sorted_rows(numbered_df) == [(i + 1, 99 - i) for i in range(100)]


def test_pagerank_survives_executor_loss_before_each_iteration(
    spark, lose_executor, monkeypatch
):
    nodes_df = make_df(spark, "node int", [(0,), (1,), (2,)])
    edges_df = make_df(
        spark, "source int, target int, weight int", [(0, 1, 1), (0, 2, 3), (1, 0, 1)]
    )
    expected = collect_sorted_rows(graph.pagerank(nodes_df, edges_df, iterations=3))
    original_checkpoint = graph.checkpoint_with

    def checkpoint_after_executor_loss(df, **metrics):
        lose_executor()
        return original_checkpoint(df, **metrics)

    monkeypatch.setattr(graph, "checkpoint_with", checkpoint_after_executor_loss)
    assert_same_rows(
        collect_sorted_rows(graph.pagerank(nodes_df, edges_df, iterations=3)), expected
    )
