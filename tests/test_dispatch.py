"""Chart and analysis requests on a small table of leaves, made up for these tests."""

import pytest

from tabulon.operators.dispatch import analyze, prepare_chart

SMALL = [(2.0, 1.0, "oak", True), (2.5, 1.5, "oak", False), (3.0, 1.0, "elm", True)]
LARGE = [(20.0, 11.0, "elm", True), (21.0, 12.0, "fig", False), (19.0, 10.0, "fig", True), (20.0, 11.0, "fig", True)]


@pytest.fixture()
def leaves(spark):
    return spark.createDataFrame(SMALL + LARGE, "length double, width double, tree string, green boolean")


def test_pie_counts_each_tree(leaves):
    rows = [tuple(r)[:2] for r in prepare_chart(leaves, "pie", x="tree").collect()]
    assert sorted(rows) == [("elm", 2), ("fig", 3), ("oak", 2)]


def test_box_takes_one_column_and_skips_booleans(leaves):
    assert prepare_chart(leaves, "box", columns=["width"]).count() == 1
    assert prepare_chart(leaves, "box").count() == 2
    with pytest.raises(ValueError):
        prepare_chart(leaves, "box", columns=["tree"])


def test_cluster_count_in_params_wins(leaves):
    found = analyze(leaves, "kmeans", ["length", "width"], {"n_clusters": 2}, n_clusters=5)
    centres = sorted((r.n, round(r.center_length, 6), round(r.center_width, 6)) for r in found.extra["centers"].collect())
    assert centres == [(3, 2.5, round(3.5 / 3, 6)), (4, 20.0, 11.0)]
    assert {(r.length < 10, r.cluster) for r in found.labelled.collect()} == {(True, 0), (False, 1)}


def test_density_analysis_reports_noise(leaves):
    found = analyze(leaves, "dbscan", ["length", "width"], {"eps": 0.3, "min_samples": 3})
    assert (found.metrics["n_clusters"], found.metrics["noise_points"]) == (2, 0)


def test_requests_that_cannot_be_met_raise(leaves):
    for request in (lambda: analyze(leaves, "kmeans", ["length", "tree"]), lambda: analyze(leaves, "kmeans", ["length", "height"]), lambda: prepare_chart(leaves, "spiral", x="length")):
        with pytest.raises(ValueError):
            request()
