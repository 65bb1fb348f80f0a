"""Removal of repeated line runs against a plain loop over all runs."""

import random

from sheetwise.llm.repeated_lines import RUN_CHARS, drop_repeated_lines


def by_loop(docs: list[tuple[int, str]]) -> dict[int, str]:
    seen, out = set(), {}
    for doc, text in sorted(docs):
        lines, gone = text.split("\n"), set()
        for i in range(len(lines)):
            for end in range(i + 1, len(lines) + 1):
                run = tuple(lines[i:end])
                if sum(map(len, run)) + len(run) >= RUN_CHARS:
                    if run in seen:
                        gone.update(range(i, end))
                    seen.add(run)
        out[doc] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_same_as_loop(spark):
    pick = random.Random(3)
    lines = ["", "a", "bb", "c" * 9, "d" * 20, "e" * 39, "f" * 45]
    docs = [(i, "\n".join(pick.choice(lines) for _ in range(pick.randint(1, 14)))) for i in range(250)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == by_loop(docs)


def test_passage_of_several_lines_goes_from_later_documents(spark):
    passage = "\n".join(f"line {i} of a passage that many documents share" for i in range(5))
    docs = [(1, f"own start\n{passage}\nown end"), (2, f"another\n{passage}"), (3, "nothing shared here")]
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[1].text == docs[0][1] and got[3].text == docs[2][1]
    assert got[2].text == "another" and got[2].removed_lines == [1, 2, 3, 4, 5] and got[2].n_lines == 6


def test_short_lines_at_the_end_of_a_repeated_run_go_too(spark):
    run = "\n".join(["a line that is long enough to be a repeat by itself", "Contact", "Imprint"])
    docs = [(1, f"{run}\nown end"), (2, f"another\n{run}\nother end"), (3, "Imprint\nContact")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: docs[0][1], 2: "another\nother end", 3: docs[2][1]}


def test_odd_rows(odd_docs, no_docs):
    got = drop_repeated_lines(odd_docs)
    rows = got.collect()
    assert len(rows) == 10 and got.columns == [*odd_docs.columns, "removed_lines", "n_lines"]
    assert sorted(str(r.text) for r in rows) == sorted(str(r.text) for r in odd_docs.collect())  # nothing repeats but whole rows
    assert [r.n_lines for r in rows if r.text is None] == [0]
    assert drop_repeated_lines(no_docs).count() == 0
