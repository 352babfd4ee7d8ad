"""Reports updated from changed cells equal those computed from all sales."""

from __future__ import annotations

import json
import os

import pytest

from martlake.operators import feeds, finance
from martlake.plans import refresh, restate
from martlake.schemas import LANDING
from martlake.sinks import files, monthly
from martlake.sources.tables import read_table
from tests import builders as B
from tests.conftest import data_dir
from tests.oracle import check_against_sql


def bag(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_updates_add_up_to_a_full_refresh(spark, small_root, scratch):
    landing, cells = f"{scratch}/landed_sales", f"{scratch}/cells"
    inputs = refresh.RefreshInputs.from_root(spark, small_root)
    read_table(spark, small_root, "landed_sales").write.parquet(landing)
    restate.start_cells(spark, landing, inputs, cells)
    # Made-up arrivals: a replay and a late sale, one without branch and date, and a compaction between two updates.
    done = dict(product_id=1, quantity=3, order_status=2, payment_status=2.0, is_online_transaction=False)
    sales = [done | dict(id="n1", branch_id=1, order_date="2025-03-05 10:00:00")] * 2 + [done | dict(id=None), dict(id="open", branch_id=1)]
    messages = B.messages(spark, [(feeds.POSTGRES, i, json.dumps({"payload": sale})) for i, sale in enumerate(sales)])
    typed = feeds.typed_sales(messages, keep_meta=True)
    for part in range(2):
        files.append_batch_once(spark, typed.filter(f"msg_offset % 2 = {part}").select(*LANDING.names), landing, part, "s")
        if part == 1:
            monthly.compact(spark, landing)
        changed = restate.update_cells(spark, landing, inputs, cells).collect()
        assert sorted(str((r["branch_id"], r["date"] and str(r["date"]))) for r in changed) == (["(1, '2025-03-05')", "(None, None)"] if part == 0 else ["(1, '2025-03-05')"])
        assert all(r["new_fact_rows"] > r["old_fact_rows"] for r in changed)
        assert restate.update_cells(spark, landing, inputs, cells).isEmpty()
    restate.start_cells(spark, landing, inputs, f"{scratch}/anew")
    assert bag(finance.published_cells(files.read_folder(spark, cells))) == bag(finance.published_cells(files.read_folder(spark, f"{scratch}/anew")))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restated_cells_equal_their_sql(spark, folder, scratch):
    root = os.path.join(data_dir(), folder)
    if not os.path.exists(root):
        pytest.skip(f"no {folder} tables")
    store = refresh.ParquetServingStore(f"{scratch}/serving")
    assert check_against_sql(restate.restated_finance_cells(spark, root, store), root, restate.RESTATED_FINANCE_CELLS_SQL) > 0
    sql = refresh.over_enlarged_landing(finance.DAILY_FINANCE_PERFORMANCE_SQL)
    published = store.read(spark, "daily_finance_performance")
    check_against_sql(published.filter("date > '1970-01-01'"), root, f"SELECT * FROM ({sql}) WHERE date IS NOT NULL")
