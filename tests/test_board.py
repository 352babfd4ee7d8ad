"""The live board equals a batch computation, however the messages are cut into batches and runs."""

from __future__ import annotations

import json
import os

import pytest

from martlake.operators import feeds
from martlake.plans import streams
from martlake.sources.feeds import FileFeed
from martlake.streaming import board
from martlake.streaming.sales import Trigger
from tests import builders as B
from tests.conftest import data_dir
from tests.oracle import check_against_sql

DONE = dict(branch_id=1, product_id=1, quantity=2, order_date="2025-12-10 09:30:00", order_status=2, payment_status=2.0)


def add_file(spark, folder: str, number: int, rows: list[tuple]) -> None:
    """One more file of the dump; ``rows`` are offsets, seconds of arrival and made-up sales, or text that is none."""
    made = [(feeds.POSTGRES, at, sale if isinstance(sale, str) else json.dumps({"payload": DONE | sale}), B.ts(f"2025-12-12 00:00:{sent:02}")) for at, sent, sale in rows]
    B.messages(spark, made).coalesce(1).write.parquet(f"{folder}/{number}")
    os.makedirs(f"{folder}/feed", exist_ok=True)
    (part,) = [f for f in os.listdir(f"{folder}/{number}") if f.endswith(".parquet")]
    os.rename(f"{folder}/{number}/{part}", f"{folder}/feed/{number}.parquet")


@pytest.mark.parametrize("fold_every", [1, 100])
def test_board_follows_updates_over_restarts(spark, scratch, fold_every):
    price = B.product(spark, [dict(id=1, price=10)])

    def arrive(number: int, rows: list[tuple]) -> dict:
        add_file(spark, scratch, number, rows)
        board.live_branch_sales_stream(
            spark, FileFeed(f"{scratch}/feed"), price, f"{scratch}/board", f"{scratch}/checkpoint", Trigger(), fold_every=fold_every)
        rows = board.read_board(spark, f"{scratch}/board").collect()
        return {(r["branch_id"], r["order_hour"] and r["order_hour"].hour): tuple(r)[2:] for r in rows}

    first = [(0, 0, dict(id="a")), (1, 1, dict(id="b", quantity=None)), (2, 2, dict(id="c", order_status=1)), (3, 3, "{broken"), (4, 4, dict(id=None))]
    assert arrive(0, first) == {(1, 9): (2, 2, 20)}
    # A sale moves to another branch, another is replayed, and one completes with an unknown product.
    assert arrive(1, [(5, 5, dict(id="a", branch_id=2)), (6, 6, dict(id="b", quantity=None)), (7, 7, dict(id="c", product_id=9))]) == {
        (2, 9): (1, 2, 20), (1, 9): (2, 2, None)}
    # A version that is older than the known one changes nothing; a cancelled sale leaves an empty cell, which goes.
    assert arrive(2, [(8, 1, dict(id="a", branch_id=7)), (9, 9, dict(id="c", payment_status=3.0)), (10, 10, dict(id="b", branch_id=None, order_date=None))]) == {
        (2, 9): (1, 2, 20), (None, None): (1, 2, 20)}
    assert arrive(3, [(11, 11, dict(id="a", branch_id=2))]) == {(2, 9): (1, 2, 20), (None, None): (1, 2, 20)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_board_equals_its_sql(spark, folder):
    root = os.path.join(data_dir(), folder)
    if not os.path.exists(root):
        pytest.skip(f"no {folder} tables")
    assert check_against_sql(streams.live_branch_sales(spark, root), root, streams.LIVE_BRANCH_SALES_SQL) > 0


def test_a_batch_that_broke_off_counts_once(spark, scratch, monkeypatch):
    price = B.product(spark, [dict(id=1, price=10)])

    def run() -> list[tuple]:
        board.live_branch_sales_stream(spark, FileFeed(f"{scratch}/feed"), price, f"{scratch}/board", f"{scratch}/checkpoint")
        return [tuple(r)[2:] for r in board.read_board(spark, f"{scratch}/board").collect()]

    add_file(spark, scratch, 0, [(0, 0, dict(id="a")), (1, 1, dict(id="b"))])
    assert run() == [(2, 4, 40)]
    add_file(spark, scratch, 1, [(2, 2, dict(id="a", quantity=5))])
    with monkeypatch.context() as patched:
        patched.setattr(board, "add_up", lambda cells: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            run()
    assert run() == [(2, 7, 70)]


def test_sales_are_corrected_without_a_python_call_for_each(spark, capsys):
    versions = spark.createDataFrame([("a", 1, "t", 0, 0, 0, "x", 1, 2, 1, 20, 1), ("b", 1, "t", 0, 1, 0, "x", 1, 3, 1, 30, 1)], board.VERSIONS).coalesce(1)
    moved = spark.range(1).selectExpr("'a' id", "2L sent", "'t' topic", "0 msg_partition", "2L msg_offset", "-1L seen", "'y' cell", *[f"1L {m}" for m in board.MEASURES])
    changes = board.corrections(moved, versions)
    assert sorted(tuple(r) for r in changes.collect()) == [("x", -1, -2, -1, -20, -1), ("y", 1, 1, 1, 1, 1)]
    changes.explain()
    assert "Pandas" not in capsys.readouterr().out
