from collections import defaultdict

from corpora import documents, texts

from playlens.llm import radix_dedup as radix


def folded(text):
    return (text or "").encode().lower()


def groups(rows):
    found = defaultdict(list)
    for i, text in rows:
        found[folded(text)].append(i)
    return found


def test_groups_match_a_plain_grouping(spark):
    base = "b" * radix.FIRST_DIGIT
    rows = [*texts(), base, base, base + "c", base + "C", base * 5, base * 5, base * 5 + "d", base * 400, base * 400]
    expected = groups(enumerate(rows))
    marked = radix.mark_copies(documents(spark, rows), carry=["doc_id"]).collect()
    assert len(marked) == len(rows)
    for r in marked:
        same = expected[folded(rows[r.row.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.row.doc_id == max(same))


def test_one_row_stays_of_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(None, "a"), (None, "a"), (None, "b"), (3, "x"), (3, "x"), (3, "y"), (2, "X"), (None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as body", "3 as `group`", "4 as kept")
    kept = radix.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((folded(r.text), r.doc_id or 0) for r in kept.collect()) == [(b"", 7), (b"a", 0), (b"b", 0), (b"x", 3), (b"y", 3)]
    assert radix.drop_copies(documents(spark, [])).count() == 0
