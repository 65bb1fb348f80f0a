"""License notices: every known wording, small changes, near misses."""

from sheetwise.llm.license_texts import TEMPLATES
from sheetwise.llm.licenses import CUES, REACH, find_licenses, license_notices

BEFORE, AFTER = "Some text that stands before. " * 30, " And some more of it." * 30


def test_every_wording_is_found():
    for name, text in TEMPLATES:
        (found,) = find_licenses(BEFORE + text + AFTER)
        assert found[0] == name and not found[4]
        assert (BEFORE + text)[found[1] : found[2]].strip(".") in text
        windows = range(max(len(text) - REACH, 1))
        assert all(any(cue in text[i : i + REACH].lower() for cue in CUES) for i in windows)


def test_changed_wording_is_named():
    mit = next(t for _, t in TEMPLATES if len(t) > 500)
    (found,) = find_licenses(BEFORE + mit.replace("free of charge", "at no cost").upper().replace(" ", "\n ") + AFTER)
    assert found[0] == "MIT" and found[4] == ["free of charge > at no cost"]


def test_copies_with_different_changes_side_by_side():
    mit = next(t for _, t in TEMPLATES if len(t) > 500)
    one = mit.replace("free of charge", "at no cost").replace("substantial", "major")
    other = mit.replace("without restriction", "with no limits").replace("persons to whom", "people who get")
    for between in ("\n", "\n\nPortions of this product come from another project:\n\n"):
        found = list(find_licenses(BEFORE + one + between + other + between + mit + AFTER))
        assert [f[0] for f in found] == ["MIT"] * 3 and [len(f[4]) for f in found] == [2, 2, 0]
        assert all(a[2] <= b[1] for a, b in zip(found, found[1:]))


def test_near_misses():
    assert [f[0] for f in find_licenses("Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0.")] == ["CC-BY-NC-4.0", "CC-BY-4.0"]
    assert not list(find_licenses("Her license to drive was not released under the circumstances. All rights are reserved for others."))


def test_odd_rows(spark, odd_docs, no_docs):
    assert license_notices(odd_docs).count() == 0 and license_notices(no_docs).count() == 0
    rows = spark.createDataFrame([(None, "All rights reserved."), (1, "x " * 200_000 + "Released under the MIT License.")], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in license_notices(rows).collect()} == {(None, "LicenseRef-all-rights-reserved"), (1, "MIT")}


def test_wordings_inside_long_texts_full_of_license_terms():
    words = " ".join("license" if i % 40 == 0 else f"w{i * 7919 % 10007}" for i in range(20_000)).split(" ")
    for name, text in TEMPLATES:
        (found,) = find_licenses(" ".join([*words[:9_000], text, *words[9_000:]]))
        assert found[0] == name and not found[4]
