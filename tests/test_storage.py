"""Tests for release publishing and temporary staging directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from marketlens.sources.folders import Folder
from marketlens.sources.releases import Releases
from marketlens.sources.scratch import get_shared_dir, staging
from tests.support import collect_rows, stopped


def publish(spark, releases, value):
    with releases.publish(f"run-{value}") as release:
        release.write("numbers", spark.range(value, value + 1))


def test_incomplete_release_is_not_visible_to_readers(spark, tmp_path):
    releases = Releases(spark, str(tmp_path / "new"))
    with pytest.raises(FileNotFoundError):
        releases.current()

    publish(spark, releases, 1)
    with stopped("before"):
        publish(spark, releases, 2)
    assert collect_rows(releases.current().read("numbers")) == [(1,)]
    assert releases.find("run-2") is None

    publish(spark, releases, 3)
    assert collect_rows(releases.current().read("numbers")) == [(3,)]
    assert sorted(collect_rows(releases.read_all("numbers"))) == [(1,), (3,)]


def test_publish_fails_if_concurrent_job_publishes_first(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another job"), releases.publish(
        "slow"
    ) as slow_release:
        slow_release.write("numbers", spark.range(1))
        publish(spark, releases, 2)
    assert [release.label for release in releases.newest_first()] == ["run-2"]


def test_current_release_lookup_cost_is_constant(spark, tmp_path, monkeypatch):
    lookups, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: lookups.append(name) or original_has(folder, name),
    )
    monkeypatch.delattr(Folder, "names")
    for release_count in (50, 5000):
        root = tmp_path / str(release_count)
        (root / "_started").mkdir(parents=True)
        for number in range(1, release_count):
            (root / "_started" / f"{number:08d}").write_text("earlier")
        publish(spark, releases := Releases(spark, str(root)), 0)
        assert len(lookups) < 30

        lookups.clear()
        assert releases.current().number == release_count
        assert len(lookups) == 2


def test_numbering_continues_for_releases_copied_without_start_markers(spark, tmp_path):
    (tmp_path / "00000003-full").mkdir()
    (tmp_path / "00000003-full" / "_PUBLISHED").touch()
    releases = Releases(spark, str(tmp_path))
    assert releases.current().number == 3

    publish(spark, releases, 1)
    assert [release.number for release in releases.newest_first()] == [4, 3]


def test_publish_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError), Releases(spark, str(tmp_path)).publish(
        "../elsewhere"
    ):
        pass


def test_staging_uses_shared_dir_and_cleans_up_only_its_own_files(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    with staging(spark) as outer:
        outer_df = outer.keep(spark.range(1))
        with staging(spark) as inner:
            inner_file = Path(urlparse(inner.keep(spark.range(1)).inputFiles()[0]).path)
            assert inner_file.is_relative_to(shared_dir) and inner_file.exists()
        assert not inner_file.exists()
        assert outer_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_must_be_configured_on_a_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
