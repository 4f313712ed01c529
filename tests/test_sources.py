"""Tests for listing and reading trip files and ingesting the zone CSV."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake import schemas
from farelake.sources.drops import (
    UnreadableTripFileError,
    profile_completeness,
    list_trip_files,
    scan_folder,
)
from farelake.sources.zone_csv import (
    ZONE_QUARANTINE,
    ZONE_TABLE,
    write_zone_tables,
    read_csv_lines,
)
from farelake.store.folder import Folder
from tests.builders import (
    make_arrow_table,
    trip_filename,
    write_trip_file,
    settings,
    make_trip,
)
from tests.comparing import assert_same_rows, collect_tuples

# Test double: a local file system that reports each file's content hash as its ETag, as object stores do.
ETAG_FILESYSTEM_SOURCE = """
    import java.io.IOException;
    import org.apache.hadoop.fs.*;

    public class StoreWithEtags extends RawLocalFileSystem {
        public static class Tagged extends FileStatus implements EtagSource {
            String etag;
            Tagged(FileStatus status) throws IOException { super(status); }
            public String getEtag() { return etag; }
        }

        public FileStatus[] listStatus(Path path) throws IOException {
            Tagged status = new Tagged(getFileStatus(path));
            status.etag = "" + java.util.Arrays.hashCode(java.nio.file.Files.readAllBytes(pathToFile(path).toPath()));
            return new FileStatus[] {status};
        }
    }
"""


@pytest.fixture
def bucket(tmp_path):
    """Create a source directory whose name looks like a Parquet file and requires URI encoding."""
    source_dir = tmp_path / "the bucket+1.parquet"
    write_trip_file(source_dir, "2024-09", [make_trip(), make_trip(tips=None)])
    return source_dir


def list_etags(spark, bucket, **options):
    return dict(
        collect_tuples(
            list_trip_files(spark, str(bucket), **options).select("filename", "etag")
        )
    )


def write_part_files(bucket, month, *tables):
    (bucket / trip_filename(month)).mkdir()
    for index, table in enumerate(tables):
        pq.write_table(table, bucket / trip_filename(month) / f"part-{index}.parquet")


def make_single_trip_table():
    return make_arrow_table([make_trip()], schemas.TRIP_FILE_SCHEMA)


def test_etag_changes_only_for_rewritten_file(spark, bucket):
    write_trip_file(bucket, "2024-10", [make_trip()])
    before = list_etags(spark, bucket)
    write_trip_file(bucket, "2024-10", [make_trip(base_passenger_fare=11.0)])
    after = list_etags(spark, bucket)
    assert sorted(after) == [trip_filename("2024-09"), trip_filename("2024-10")]
    assert [filename for filename in after if after[filename] != before[filename]] == [
        trip_filename("2024-10")
    ]


def test_content_etag_detects_change_with_same_size_and_mtime(spark, bucket):
    path = write_trip_file(bucket, "2024-09", [make_trip(base_passenger_fare=11.0)])
    original_stat = path.stat()
    before = list_etags(spark, bucket, by_content=True)
    write_trip_file(bucket, "2024-09", [make_trip(base_passenger_fare=12.0)])
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert path.stat().st_size == original_stat.st_size
    assert list_etags(spark, bucket, by_content=True) != before


def test_filesystem_etag_takes_precedence_over_size_and_mtime(spark, bucket):
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(ETAG_FILESYSTEM_SOURCE)
    etag_fs = compiler.getClassLoader().loadClass("StoreWithEtags").newInstance()
    etag_fs.initialize(
        spark._jvm.java.net.URI("file:///"), spark._jsc.hadoopConfiguration()
    )
    with_etags = Folder(spark, str(bucket))
    without_etags = Folder(spark, str(bucket))
    with_etags._files = etag_fs

    def write_version(fare, mtime):
        path = write_trip_file(bucket, "2024-09", [make_trip(base_passenger_fare=fare)])
        os.utime(path, (mtime, mtime))
        return [folder.versions(path.name) for folder in (with_etags, without_etags)]

    original = write_version(11.0, 1000)
    new_mtime = write_version(11.0, 2000)
    new_content = write_version(12.0, 1000)
    assert [before == after for before, after in zip(original, new_mtime)] == [
        True,
        False,
    ]
    assert [before == after for before, after in zip(original, new_content)] == [
        False,
        True,
    ]


def test_lists_all_files_in_large_directory(spark, tmp_path):
    filenames = {f"drop {index}+%é.parquet" for index in range(1200)}
    for filename in filenames:
        (tmp_path / filename).write_text("x")
    assert set(list_etags(spark, f"{tmp_path.as_uri()}/")) == filenames


def test_scan_adds_source_metadata_to_single_and_multipart_files(spark, bucket):
    write_part_files(
        bucket,
        "2024-10",
        make_single_trip_table(),
        make_single_trip_table(),
        make_single_trip_table(),
    )
    profile_df = profile_completeness(scan_folder(spark, str(bucket)))
    assert profile_df.count() == 2 * 24
    assert_same_rows(
        profile_df.filter("column_name = 'tips'").drop("column_name"),
        [
            (trip_filename("2024-09"), "2024-09", 2, 1),
            (trip_filename("2024-10"), "2024-10", 3, 0),
        ],
    )


def test_accepts_provider_int32_and_mixed_case_id_column(spark, bucket):
    table = (
        make_single_trip_table()
        .drop_columns("pulocationid")
        .append_column("PULocationID", pa.array([77], pa.int32()))
    )
    pq.write_table(table, bucket / trip_filename("2024-09"))
    assert collect_tuples(scan_folder(spark, str(bucket)).select("pulocationid")) == [
        (77,)
    ]


def test_empty_directory_returns_no_trips(spark, tmp_path):
    assert profile_completeness(scan_folder(spark, str(tmp_path))).count() == 0


@pytest.mark.parametrize("by_content", [False, True])
def test_empty_trip_file_is_listed_but_rejected_on_scan(spark, bucket, by_content):
    (bucket / trip_filename("2024-10")).touch()
    (bucket / trip_filename("2024-11")).mkdir()
    assert len(list_etags(spark, bucket, by_content=by_content)) == 3
    with pytest.raises(UnreadableTripFileError, match="(?s)2024-10.*2024-11"):
        scan_folder(spark, str(bucket))


def test_rejects_empty_part_file(spark, bucket):
    write_part_files(bucket, "2024-10", make_single_trip_table())
    (bucket / trip_filename("2024-10") / "part-1.parquet").touch()
    with pytest.raises(UnreadableTripFileError, match="2024-10"):
        scan_folder(spark, str(bucket))


def test_rejects_invalid_filename(spark, bucket):
    pq.write_table(make_single_trip_table(), bucket / "october.parquet")
    with pytest.raises(UnreadableTripFileError, match="october.parquet: its name"):
        scan_folder(spark, str(bucket))


def test_rejects_corrupt_file_even_with_ignore_corrupt_files_enabled(spark, bucket):
    # Synthetic test data: bytes that are not valid Parquet.
    (bucket / trip_filename("2024-10")).write_bytes(b"not a parquet file")
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": True}), pytest.raises(
        UnreadableTripFileError, match="2024-10"
    ):
        scan_folder(spark, str(bucket))


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, bucket):
    invalid_table = (
        make_single_trip_table()
        .drop_columns(["tips", "trip_miles"])
        .append_column("trip_miles", pa.array(["far"]))
    )
    pq.write_table(invalid_table, bucket / trip_filename("2024-10"))
    with pytest.raises(
        UnreadableTripFileError,
        match="trip_miles is string, not double; column tips is missing",
    ):
        scan_folder(spark, str(bucket))


def test_detects_column_missing_from_one_part_file(spark, bucket):
    write_part_files(
        bucket,
        "2024-10",
        make_single_trip_table(),
        make_single_trip_table().drop_columns("tips"),
    )
    with pytest.raises(UnreadableTripFileError, match="column tips is missing"):
        scan_folder(spark, str(bucket))


def test_zone_csv_loads_valid_rows_and_quarantines_invalid_rows(
    spark, warehouse, tmp_path
):
    # Synthetic test data: the last three lines are invalid.
    lines = [
        "LocationID,Borough,Zone,service_zone",
        '1,N/A,"Pier ""9"", East",',
        "01,A,B,C",
        "",
        '2,"A,B,C',
    ]
    (tmp_path / "zones.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    write_zone_tables(warehouse, read_csv_lines(spark, str(tmp_path / "zones.csv")))
    assert_same_rows(
        warehouse.read(ZONE_TABLE), [(2, 1, "N/A", 'Pier "9", East', None)]
    )
    assert_same_rows(
        warehouse.read(ZONE_QUARANTINE).select("line_no", "raw_line", "status"),
        [(3, lines[2], "repeated"), (4, "", "malformed"), (5, lines[4], "malformed")],
    )
