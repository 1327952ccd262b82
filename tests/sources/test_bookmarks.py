import os

from tarnhouse.sources.bookmarks import read_since
from tarnhouse.sources.raw import BRANDS
from tests.comparing import values


def test_files_before_bookmark_are_not_opened(spark, landing):
    old_file = landing.add(BRANDS, {"brand": "Old"})
    _, bookmark = read_since(spark, BRANDS, landing.dir, None)
    landing.add(BRANDS, {"brand": "New"})

    # Deliberately corrupt the old file, preserving its size and mtime, so that reading it would fail.
    original_stat = old_file.stat()
    old_file.write_bytes(bytes(original_stat.st_size))
    os.utime(old_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    df, _ = read_since(spark, BRANDS, landing.dir, bookmark)
    assert values(df, "brand") == ["New"]


def test_bookmark_from_empty_directory_does_not_skip_new_files(spark, landing):
    _, bookmark = read_since(spark, BRANDS, landing.dir, None)
    landing.add(BRANDS, {"brand": "First"})
    df, _ = read_since(spark, BRANDS, landing.dir, bookmark)
    assert values(df, "brand") == ["First"]
