"""Member lines, genre-list parsing and cluster profiles."""

from __future__ import annotations

import pytest

from quarry.functions.idlists import parse_int_list, parse_member_ids
from quarry.operators import profile as T
from quarry.sources.members import member_pairs, read_member_text, write_member_lines


@pytest.mark.parametrize(
    "text,expected",
    [
        ("[26, 691]", [26, 691]),
        ("[ 26 ,281 ,744 ]", [26, 281, 744]),
        ("[26, 26]", [26, 26]),
        ("[]", []),
        (None, []),
        ("26", []),
        ("(26, 691)", []),
        ("[26,]", []),
        ("[54, 79, 351,]", []),
        ("[26, 'x']", []),
        ("[1.5]", []),
        ("[99999999999]", []),
        ("[-3]", [-3]),
    ],
)
def test_parse_int_list(spark, text, expected):
    df = spark.createDataFrame([(text,)], "g string")
    assert df.select(parse_int_list("g")).first()[0] == expected


def test_parse_member_ids(spark):
    df = spark.createDataFrame([(" 1, 2,,x,3,2,",)], "m string")
    assert df.select(parse_member_ids("m")).first()[0] == [1, 2, 3, 2]


def test_golden_profile(spark, tmp_path):
    path = tmp_path / "members.txt"
    path.write_text("1,2,3\n4\n")
    pairs = member_pairs(read_member_text(spark, str(path)))
    tracks = spark.createDataFrame([(1, "[10, 20]"), (2, "[10, 99]"), (3, "[]"), (4, "[30, 31]")], "track_id long, genres string")
    tags = tracks.select("track_id", parse_int_list("genres").alias("genre_ids"))
    dim = spark.createDataFrame([(10, "Rock"), (20, "Pop"), (30, "Folk"), (31, "Folk")], "genre_id int, title string")
    got = {r["cluster_id"]: [(g["title"], g["count"]) for g in r["top_genres"]] for r in T.profile_clusters(pairs, tags, dim).collect()}
    assert got == {0: [("Rock", 2), ("Pop", 1), (None, 1)], 1: [("Folk", 2)]}


def test_member_text_numbering_and_round_trip(spark, tmp_path):
    path = tmp_path / "m.txt"
    path.write_text("5, 3,\n\n 7,x\n")
    rows = sorted(tuple(r) for r in member_pairs(read_member_text(spark, str(path))).collect())
    assert rows == [(0, 3), (0, 5), (2, 7)]
    assignment = spark.createDataFrame([(0, 9), (0, 2), (1, 4), (0, 2)], "cluster_id int, track_id long")
    out = str(tmp_path / "out")
    write_member_lines(assignment, out)
    text = open(next(p for p in (tmp_path / "out").glob("part-*"))).read()
    assert text == "2,9\n4\n"
    back = sorted(tuple(r) for r in member_pairs(read_member_text(spark, out)).collect())
    assert back == [(0, 2), (0, 9), (1, 4)]


def test_token_reader_equals_line_reader_across_splits(spark, tmp_path):
    import random

    from quarry.sources.members import member_rows, read_member_table, read_member_text_pairs, write_member_table

    rng = random.Random(1)
    lines = [",".join(str(rng.randint(0, 10**6)) for _ in range(rng.randint(0, 2000))) for _ in range(30)]
    path = tmp_path / "big.txt"
    path.write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        tokens = sorted(tuple(r) for r in read_member_text_pairs(spark, str(path)).collect())
        whole = sorted(tuple(r) for r in member_rows(read_member_text(spark, str(path))).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tokens == whole and len(tokens) > 10000
    assignment = member_pairs(read_member_text(spark, str(path)))
    write_member_table(assignment, str(tmp_path / "tbl"), 500)
    back = member_pairs(read_member_table(spark, str(tmp_path / "tbl")))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, assignment.collect()))
    assert max(len(r["members"].split(",")) for r in read_member_table(spark, str(tmp_path / "tbl")).collect()) < 800


def test_genre_list_with_a_line_break(spark):
    df = spark.createDataFrame([("[1,\n 2]",)], "genres string")
    assert df.select(parse_int_list("genres").alias("g")).first().g == [1, 2]
