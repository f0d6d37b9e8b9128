"""CSV source: the campaign tables survive a write and read through CSV unchanged."""

from __future__ import annotations

import os
import tempfile

from featurefold.sources import campaigns as S


def test_train_round_trip_through_csv(spark, sf):
    df = S.read_train(spark, sf)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "train_csv")
    S.write_csv(df, path)
    back = S.read_train_csv(spark, path, null_value=S.NULL_MARK)
    assert back.count() == df.count()
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_template_round_trip_without_header(spark, sf):
    df = S.read_template(spark, sf)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "template_csv")
    S.write_csv(df, path, header=False)
    back = S.read_template_csv(spark, path, null_value=S.NULL_MARK)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_delivered_files_keep_their_cells(spark):
    # made-up deliveries with line breaks, quotes and missing cells
    header = "id,goal,country,duration,category1,category2,html_content"
    files = [
        (1, "train", f'{header},state\n1,1-2, US,30,art,"a,b","<p>""x""\n\n y</p> ",1\n1,1-2, US,30,art,"a,b","<p>""x""\n\n y</p> ",1\n'),
        (2, "train", f'{header},state\n2,,"",,,é,,'),
        (3, "test", f"{header}\n3,TBD,AU,5,x,y,z\n"),
        (4, "template", "3,0\n9,1\n"),
    ]
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "files")
    S.write_delivered_files(spark.createDataFrame(files, "file_id long, kind string, content string"), path)
    found = [tuple(r) for r in S.read_delivered_files(spark, path).collect()]
    first = ("train", 1, "1-2", " US", 30, "art", "a,b", '<p>"x"\n\n y</p> ', 1)
    none = (None,) * 6
    assert sorted(found, key=repr) == sorted([
        first, first, ("train", 2, None, None, None, None, "é", None, None), ("test", 3, "TBD", "AU", 5, "x", "y", "z", None),
        ("template", 3, *none, 0), ("template", 9, *none, 1)], key=repr)
