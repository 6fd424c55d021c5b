from sluiceway.sources.landing import LandingFolder
from tests.support.feeds import write_feed_file, march


def test_current_returns_latest_file_per_date(spark, tmp_path):
    root = tmp_path / "landing [1]"
    original_file = write_feed_file(root / "z", march(2), [])
    other_date_file = write_feed_file(root, march(1), [])
    latest_file = write_feed_file(root / "a", march(2), [])
    (root / "telemetry_2024-02-30.csv").touch()
    (root / "notes.txt").touch()

    landing = LandingFolder(spark, str(root))
    assert [d.path for d in landing.deliveries()] == [
        f"file:{p}" for p in (original_file, other_date_file, latest_file)
    ]
    assert [d.path for d in landing.current().values()] == [
        f"file:{other_date_file}",
        f"file:{latest_file}",
    ]
    assert list(landing.current(march(2), march(9))) == [march(2)]
