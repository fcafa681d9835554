"""Ranks of the URL graph while files land in batches."""

from __future__ import annotations

from iterlytics.operators import ranking
from iterlytics.operators.parse import parse_edges
from iterlytics.plans import storage, url_refresh
from tests.rows import assert_same_rows

SCHEMA = "file string, value string"


def test_job_matches_sql_and_continues(spark, tiny, duck_tiny, workdir):
    expected = duck_tiny.execute(url_refresh.LINK_RANK_URL_INCREMENTAL_REFRESH_SQL).fetchall()
    for _ in range(2):
        assert_same_rows(url_refresh.link_rank_url_incremental_refresh(spark, tiny, workdir, days=15).collect(), expected)
        loads = len(storage.child_names(spark, f"{workdir}/loads"))
        assert loads == len(storage.child_names(spark, f"{workdir}/ranks")) > 1


def test_each_file_counts_once_and_a_stopped_load_is_repeated(spark, workdir):
    """Made-up files: repeated and invalid lines, self-links, and one file without a name."""
    files = [("b", "x\ty"), ("b", "x\ty"), ("b", "y\tx"), (None, "y\ty"), ("a", "z\tx"), ("a", ""), ("c", "only")]
    frame = lambda names: spark.createDataFrame([f for f in files if f[0] in names], SCHEMA)
    assert url_refresh.current_ranks(spark, workdir).isEmpty()
    assert url_refresh.load_files(frame(["b", None]), workdir)
    parse_edges(frame(["a"]), "string").select("src", "dst").write.parquet(f"{workdir}/loads/stopped/edges")
    for names in (["b", None], ["b"], ["b", "a"], ["a", "c"], ["c"]):
        url_refresh.load_files(frame(names), workdir)
        url_refresh.publish_ranks(spark, workdir)
    whole = ranking.link_rank(parse_edges(spark.createDataFrame(files, SCHEMA), "string").select("src", "dst"), 3)
    assert_same_rows(url_refresh.current_ranks(spark, workdir).collect(), [tuple(r) for r in whole.collect()])
    assert not url_refresh.load_files(frame(["a", "b", "c", None]), workdir)
