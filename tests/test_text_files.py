"""Words of plain text files are counted like those of a table."""

from __future__ import annotations

from keyflow.plans.words import word_histogram
from keyflow.sources.text_files import read_sentences


def test_words_of_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("To be, or not to be\n\n")
    (tmp_path / "b.txt").write_text("be")
    counts = {r["word"]: r["count"] for r in word_histogram(read_sentences(spark, str(tmp_path))).collect()}
    assert counts == {"to": 2, "be": 3, "or": 1, "not": 1}
    empty = tmp_path / "empty"
    empty.mkdir()
    (empty / "c.txt").write_text("")
    assert word_histogram(read_sentences(spark, str(empty))).count() == 0
