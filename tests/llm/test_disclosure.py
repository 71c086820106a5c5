import re

from corpora import documents, texts

from playlens.llm import disclosure

#: Personal data made up for these tests; the card number is a public test number.
INVENTED = [
    "write to a.b+c@mail-1.example.com, or x@y or @z.de or é@a.b.c@d.e", "a@b.c_d@e.f a@b.c.@d.e", "1.2.3.4.5.6.7.8 999.1.1.1 0001.02.3.255 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 and 41111111111111119999999 4  1", "+1 (555) 010-9999 +12 +1-2 + 3 ++4912345678901. +1(((((2",
    "9" * 5000 + ".1.1.1 " + "x" * 100_000 + " " + "7" * 100_000, "@" * 3000, "a." * 40_000 + "@",
]


def forms(text):
    """The same search by plain expressions."""
    text = text or ""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(len(p) < 50 and int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        if 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0:
            found.append((2, *m.span()))
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.findall("[0-9]", m[0])) <= 15]


def test_forms_match_plain_expressions():
    for text in [t for t in texts() + INVENTED if len(t or "") < 6000]:
        assert disclosure.find_forms(text or "") == forms(text)
    assert sum(len(forms(t)) for t in INVENTED[:5]) > 8


def test_long_runs_take_little_time():
    for text in INVENTED[5:]:
        disclosure.find_forms(text * 3)


def companions():
    """'Zorblatt' always stands by one address, 'quince' mostly; 'shared' anywhere. All invented."""
    words = [f"w{i} v{i} shared" for i in range(200)]
    rows = [f"{w} Zorblatt, quince jo@mail.example.com {w}" for w in words[:6]]
    rows += [f"{w} quince and others" for w in words[6:10]] + words[10:]
    rows += ["copied oddword near ann@mail.example.com"] * 9 + [None, "", "the zorblatt! (again)"]
    return rows


def test_terms_that_reveal_an_entity_are_found_everywhere(spark):
    rows = companions()
    found = {r.doc_id: [(disclosure.KINDS[s.kind], rows[r.doc_id][s.start:s.end]) for s in r.spans]
             for r in disclosure.find_personal_data(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert found[0] == [("email", "jo@mail.example.com"), ("general", "quince"), ("removed", "Zorblatt")]
    assert found[7] == [("general", "quince")] and found[50] == [] and found[len(rows) - 1] == [("removed", "zorblatt")]
    assert found[205] == [("email", "ann@mail.example.com")]


def test_disclosure_is_the_share_of_information(spark):
    found = {round(r.disclosure, 6) for r in disclosure.revealing_terms(documents(spark, companions())).collect()}
    n, entity = len(companions()), 6
    import math

    assert found == {round(math.log2(n * 6 / (w * entity)) / math.log2(n / entity), 6) for w in (7, 10)}


def test_passages_of_one_document_count_each(spark):
    """Invented: one long text names Zorblatt beside an address in three places; two others share a contact line first."""
    filler = " ".join(f"f{i}" for i in range(20))
    long = f" {filler} ".join(f"a{i} b{i} Zorblatt jo@mail.example.com c{i}" for i in range(3))
    shared = [f"contact ann@mail.example.com {filler} d{i} e{i} Quandry ann@mail.example.com g{i}" for i in range(3)]
    rows = [long, *shared, *["copied oddword near bob@mail.example.com"] * 5, *[f"w{i} v{i}" for i in range(100)]]
    found = {r.doc_id: {rows[r.doc_id][s.start:s.end] for s in r.spans if s.kind >= disclosure.FORMS}
             for r in disclosure.find_personal_data(documents(spark, rows)).collect()}
    assert "Zorblatt" in found[0] and all("Quandry" in found[i] for i in (1, 2, 3)) and not found[4]
    together = disclosure.company(documents(spark, [long]), 8).groupBy("term").sum("documents").collect()
    assert {r[1] for r in together} == {1}


def test_neighbours_are_whole_words():
    """The addresses are invented."""
    long = [c * 300 for c in "abcdef"]
    text = " ".join([*long[:3], "(jo@mail.example.com,ann@mail.example.com)", *long[3:]])
    spans = [span[1:] for span in disclosure.find_forms(text)]
    assert list(disclosure.neighbours(text, spans, 2)) == [[*long[1:3], "(", ",", *long[3:5]], [*long[1:3], ",", ")", *long[3:5]]]
    assert list(disclosure.neighbours("a@b.cd", [(0, 6)], 2)) == [[]] and list(disclosure.neighbours("", [], 2)) == []
    apart = "x +1 555 010 9999 y z"
    assert list(disclosure.neighbours(apart, [(2, 17)], 8)) == [["x", "y", "z"]]


def test_texts_are_cleaned(spark):
    docs = documents(spark, companions()).withColumnRenamed("lang", "spans").withColumnRenamed("source", "own")
    cleaned = disclosure.sanitise(docs)
    assert cleaned.columns == docs.columns
    rows = {r.doc_id: r.text for r in cleaned.collect()}
    assert rows[0] == "w0 v0 shared , [something] [email] w0 v0 shared" and rows[50] == companions()[50]
    assert sorted(rows) == list(range(len(companions())))
    assert disclosure.sanitise(documents(spark, [])).count() == 0
    unnamed = spark.createDataFrame([(None, "a@b.cd"), (None, None), (1, "+1 555 010 9999"), (1, "x")], "doc_id long, text string")
    assert {r.text for r in disclosure.sanitise(unnamed).collect()} == {"[email]", None, "[phone]", "x"}
