"""Several writers that save one dataset at the same time."""

from concurrent.futures import ThreadPoolExecutor

from tabulon.session import create_once
from tabulon.sources.store import DatasetStore


def test_writers_at_once_get_their_own_versions(spark, tmp_path):
    store = DatasetStore(spark, str(tmp_path))
    with ThreadPoolExecutor(4) as pool:
        saved = list(pool.map(lambda n: (n, store.save(spark.range(n), "sales")[0]), range(1, 5)))
    assert sorted(version for _, version in saved) == [1, 2, 3, 4]
    assert all(store.load("sales", version).count() == n for n, version in saved)
    assert store.save(spark.range(9), "sales")[0] == 5


def test_a_file_is_created_once(spark, tmp_path):
    for path in (f"{tmp_path}/a/1", f"file://{tmp_path}/b/1"):
        assert create_once(spark, path) and not create_once(spark, path)
