"""Physical plans: pushdown, pruning, no Python in the hot path, shuffles where expected."""

import contextlib
import io

from helpers import MESSY_BATCH, manifest, write_file
from meterline.operators.metrics import summarize
from meterline.operators.quality import dedupe, passing
from meterline.plans import bronze, explore, silver
from meterline.plans.layout import Layout
from meterline.schema import RULE_NAMES


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_sql_text_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(explore.filter_pushdown(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(fare_amount), GreaterThan(fare_amount,200.0)]" in plan


def test_narrow_projection_reads_only_its_columns(spark, data_dir):
    plan = _plan(explore.key_frequency(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<payment_type:string>" in plan


def test_tagging_is_shuffle_free_and_dedup_pre_aggregates(spark, tmp_root):
    write_file(tmp_root, "in/a.json", MESSY_BATCH)
    layout = Layout(tmp_root + "/lake")
    bronze.ingest(spark, tmp_root + "/in", manifest(spark, [("a.json", "batch", 1)]), layout)
    tagged = silver.tagged_rows(bronze.read_bronze(spark, layout))
    plan = _plan(tagged)
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    deduped = _plan(dedupe(passing(tagged, RULE_NAMES)))
    assert deduped.count("Exchange") == 1
    assert "partial_min" in deduped
    gold = _plan(summarize(silver.split(tagged, RULE_NAMES)[0]))
    assert "partial_sum" in gold and "Python" not in gold
