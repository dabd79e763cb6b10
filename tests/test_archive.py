"""Importing an archive's CSV export whose column names span several header rows."""

import datetime

import pytest

from quarry.plans.archive import run_archive_csv_import_job
from quarry.sources.features import header_names, read_multiheader_csv

TRACKS = (
    ",set,track,track,track,track,track\n,subset,title,genres,duration,listens,date_created\ntrack_id,,,,,,\n"
    '2,small,"A ""quoted"", title","[1, 2]",7,12345678901,2008-11-26T01:48:12.000001Z\n'
    '3,,"two\nlines\r\nand a \\ more",[],,0,\n'
    '4,large,  Spaced é  ,"[26,]",x,1,1970-01-01T02:00:00+02:00\n'
)
FEATURES = ",tone,tone,beat\n,mean,std,mean\n,01,01,01\ntrack_id,,,\n2,0.1,2.0,3.0\n4,4.5,,\n9,1e-3,5,6\n"


def test_archive_becomes_typed_tables(spark, tmp_path):
    (tmp_path / "tracks.csv").write_text(TRACKS, encoding="utf-8", newline="")
    (tmp_path / "features.csv").write_text(FEATURES)
    table = run_archive_csv_import_job(spark, f"{tmp_path}/tracks.csv", f"{tmp_path}/features.csv", f"{tmp_path}/out")
    utc = lambda text: datetime.datetime.fromisoformat(text).astimezone().replace(tzinfo=None)
    single = 0.10000000149011612  # the features are single precision
    assert [tuple(r) for r in table.orderBy("track_id").collect()] == [
        (2, "small", 'A "quoted", title', "[1, 2]", 7, 12345678901, utc("2008-11-26T01:48:12.000001+00:00"), [single, 3.0]),
        (3, None, "two\nlines\r\nand a \\ more", "[]", None, 0, None, None),
        (4, "large", "  Spaced é  ", "[26,]", None, 1, utc("1970-01-01T00:00:00+00:00"), [4.5, None]),
        (9, None, None, None, None, None, None, [0.0010000000474974513, 6.0]),
    ]
    assert table.columns == ["track_id", "set__subset", *[f"track__{c}" for c in ("title", "genres", "duration", "listens", "date_created")], "features"]
    features = spark.read.parquet(f"{tmp_path}/out/features")
    assert dict(features.dtypes) == {"track_id": "bigint", "tone__mean__01": "float", "tone__std__01": "float", "beat__mean__01": "float"}
    assert dict(spark.read.parquet(f"{tmp_path}/out/tracks").dtypes)["track__date_created"] == "timestamp"


def test_header_rows_stand_in_the_first_of_several_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("g,x,y.z\ns,mean,std\n1,1,2\n")
    (tmp_path / "b.csv").write_text("".join(f"{i},{i},3\n" for i in range(2, 2000)))
    table = read_multiheader_csv(spark, str(tmp_path), levels=2)
    assert table.columns == ["track_id", "x__mean", "y.z__std"] and table.count() == 1999


def test_unusable_headers_are_refused(spark, tmp_path):
    (tmp_path / "same.csv").write_text("g,x,x\ns,mean,mean\n1,1,2\n")
    (tmp_path / "short.csv").write_text("g,x\n")
    with pytest.raises(ValueError, match="several columns"):
        header_names(spark, f"{tmp_path}/same.csv", 2)
    with pytest.raises(ValueError, match="fewer than 2"):
        header_names(spark, f"{tmp_path}/short.csv", 2)
