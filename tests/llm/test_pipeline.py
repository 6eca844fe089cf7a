"""The deduplicating stages of the corpus pipeline on odd rows that the test makes up."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long, `a.b` int"
LONG = " ".join(f"word{i}" for i in range(40))


def test_one_row_of_each_group_stays(spark):
    """A repeated row, an id with two texts, rows without an id and without words, and a column name with a dot."""
    rows = [(1, LONG, "s", 1, 1), (1, LONG, "s", 1, 1), (2, f"{LONG} more", None, 1, 2), (2, "quite another text that stands alone here", "s", 1, 3),
            (None, LONG, "s", 1, 4), (None, "a text of its own without any id at all", "s", 1, 5), (3, None, "s", 0, 6), (4, "", "s", 0, 7)]
    got = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "")
    kept = [r["a.b"] for r in got.collect()]
    assert got.columns == ["doc_id", "text", "source", "n_chars", "a.b"]
    assert sorted(k for k in kept if k not in (1, 2, 4)) == [3, 5, 6, 7] and len(kept) == 5


def test_lines_are_dropped_and_rows_stay(spark):
    line = "this line stands in both documents word for word"
    rows = [(1, f"{line}\nfirst own line of the document", "s", 5, 1), (2, f"{line}\nsecond has other words altogether here", "s", 5, 2), (3, None, "s", None, 3)]
    got = {r["a.b"]: r for r in corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert line in got[1]["text"] and line not in got[2]["text"] and len(got) == 3
    assert got[2]["n_chars"] == len(got[2]["text"]) and got[3]["n_chars"] is None
