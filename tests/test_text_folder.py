"""Text folders whose file names hold blanks and signs."""

from docsignals.sources.files import scan_text_documents


def test_names_are_read_as_written(spark, tmp_path):
    (tmp_path / "minutes").mkdir()
    for name in ("a b%.txt", "c +1%20.txt", "é.v2.txt"):
        (tmp_path / "minutes" / name).write_text(f"text of {name}\n")
    got = {(r.doc_type, r.doc_id, r.local_path, r.text) for r in scan_text_documents(spark, str(tmp_path)).collect()}
    assert got == {("minutes", n[:-4], f"minutes/{n}", f"text of {n}\n") for n in ("a b%.txt", "c +1%20.txt", "é.v2.txt")}
