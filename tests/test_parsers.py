"""Feed validation and catalogue parsing on hand-written lines, including dirty ones."""

from __future__ import annotations

from reelstats.sources.catalogue import movies
from reelstats.sources.feed import first_per_key, parse_feed_lines

# Made-up feed lines, each with the rejection reason expected (None: valid).
FEED = [
    ("1::10::4::978300760", None),
    (" 2 :: 11 :: 3.5 :: 978300761 ", None),
    ("3::12::5.0::978300762\r", None),
    ("3::12::5.0::978300762\r\r", "bad ts"),
    ("4\t13\t4\t978300763", "not four fields"),
    ("5::14::4", "not four fields"),
    ("5::14::4::978300764::x", "not four fields"),
    ("6::15::four::978300765", "bad rating"),
    ("6::15::4,5::978300765", "bad rating"),
    ("6::15::NaN::978300765", "bad rating"),
    ("6::15::0::978300765", "bad rating"),
    ("6::15::5.5::978300765", "bad rating"),
    ("6::15::3.3::978300765", "bad rating"),
    ("-7::16::4::978300766", "bad user_id"),
    ("0::16::4::978300766", "bad user_id"),
    ("7::1b6::4::978300766", "bad movie_id"),
    ("8::17::4::978300767000", "bad ts"),
    ("8::17::4::-5", "bad ts"),
    ("8::17::4::4102444800", None),
    ("   ", "blank line"),
    ("", "blank line"),
    ("user_id::movie_id::rating::timestamp", "bad user_id"),
    ("99999999999999999999::17::4::1", "bad user_id"),
]


def test_feed_reasons(spark):
    rows = [("f1", i + 1, line) for i, (line, _) in enumerate(FEED)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    got = {r.line_no: r.reason for r in parse_feed_lines(df).collect()}
    assert got == {i + 1: reason for i, (_, reason) in enumerate(FEED)}


def test_first_line_per_key_wins(spark):
    rows = [("b", 1, "1::2::3::100"), ("a", 9, "1::2::4::100"), ("a", 10, "1::2::5::100"), ("a", 1, "1::3::1::100")]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    valid = parse_feed_lines(df).where("reason is null")
    got = {(r.user_id, r.movie_id, r.ts): (r.rating, r.file, r.line_no) for r in first_per_key(valid).collect()}
    assert got == {(1, 2, 100): (4.0, "a", 9), (1, 3, 100): (1.0, "a", 1)}


# Made-up catalogue lines covering the dirty shapes of the file.
CATALOGUE = [
    (1, "movieId::title::genres"),
    (2, "1::Harbour Lights (1994)::Comedy|Drama"),
    (3, "2::No Year Here::Drama"),
    (4, "3::Missing Genres (2001)"),
    (5, "4::Stray Field (1999)::Action::extra"),
    (6, "5 ::Space Before (1998)::drama"),
    (7, "1::Harbour Lights (1994)::Comedy|Drama"),
    (8, "2::Changed Later (2000)::Horror"),
    (9, ""),
    (10, "# a comment"),
    (11, "x7::Bad Id (1990)::Drama"),
]


def test_catalogue(spark):
    df = spark.createDataFrame(CATALOGUE, "line_no bigint, line string")
    got = {r.movie_id: (r.title, r.genres) for r in movies(df).collect()}
    assert got == {
        1: ("Harbour Lights (1994)", "Comedy|Drama"),
        2: ("No Year Here", "Drama"),
        3: ("Missing Genres (2001)", ""),
        4: ("Stray Field (1999)", "Action::extra"),
        5: ("Space Before (1998)", "drama"),
    }


def test_archive_members_by_name(spark, tmp_path):
    import zipfile

    from reelstats.sources.archives import archive_lines

    # Made-up archive contents for the test.
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        z.writestr("set/ratings.dat", "1::2::3::4\n5::6::7::8\r\n")
        z.writestr("set/movies.dat", "1::X (1999)::Drama")
        z.writestr("set/readme.txt", "ignored")
    with zipfile.ZipFile(tmp_path / "b.zip", "w") as z:
        z.writestr("other/ratings.dat", "9::9::9::9\n")
    got = {(r.archive.rsplit("/", 1)[-1], r.member, r.line_no, r.line) for r in
           archive_lines(spark, str(tmp_path), ("ratings.dat", "movies.dat"), batch_lines=1).collect()}
    assert got == {
        ("a.zip", "set/ratings.dat", 1, "1::2::3::4"),
        ("a.zip", "set/ratings.dat", 2, "5::6::7::8\r"),
        ("a.zip", "set/movies.dat", 1, "1::X (1999)::Drama"),
        ("b.zip", "other/ratings.dat", 1, "9::9::9::9"),
    }
