"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import contextlib
import io

from wxarchive.operators import geo, observations as obs_ops, versions
from wxarchive.plans import observation_jobs as oj
from wxarchive.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_rainfall_pushes_filter_prunes_columns_and_aggregates_map_side(spark, data_dir):
    p = plan(oj.rainfall_means(spark, f"{data_dir}/sf0.01"))
    assert "EqualTo(element,PRCP)" in p
    assert "ReadSchema: struct<id:string,date:date,element:string,value:int>" in p
    assert "partial_sum" in p and "RoundRobinPartitioning" not in p


def test_latest_version_is_chosen_map_side_first(spark, data_dir):
    p = plan(versions.current_values(read_table(spark, f"{data_dir}/sf0.01", "observations"), ["PRCP"]))
    assert p.index("partial_max") > p.index("Exchange")  # the partial step sits below the exchange


def test_top_k_uses_bounded_sort(spark, data_dir):
    p = plan(oj.wettest_country_years(spark, f"{data_dir}/sf0.01"))
    assert "TakeOrderedAndProject" in p


def test_native_distance_has_no_python_and_no_cartesian(spark, data_dir):
    p = plan(geo.pair_distances(read_table(spark, f"{data_dir}/sf0.01", "stations"), "TK", blocks=4))
    assert "EvalPython" not in p and "CartesianProduct" not in p and "NestedLoopJoin" not in p


def test_extract_prefix_reaches_both_scans(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    p = plan(obs_ops.country_extract(read_table(spark, root, "observations"), read_table(spark, root, "stations"), "TK"))
    assert p.count("StringStartsWith(id,TK)") == 2
