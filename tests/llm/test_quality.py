"""Quality measures against plain Python, and the verdicts on planted outliers."""

from __future__ import annotations

import re

import pyarrow as pa

from eventlens.llm.quality import judge_quality, measure


def plainly(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_counts(sentences):
    texts = [sentences(80, 6) for _ in range(40)] + [None, "", " \t\n", "é ñ é ñ é ñ\n#|<x>\n\n \n#|<x>", "a\nb\na\n a\na", "x" * 9000 + " y", "a a a a", "\x0b\x0ca\xa0b\x85c"]
    got = measure(pa.array(texts))
    assert list(zip(*(got[k].tolist() for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")))) == [plainly(t) for t in texts]


def test_outliers_of_their_own_group_fail(spark, sentences):
    rows = [(i, sentences(120, 10_000), "en", "web") for i in range(300)]
    # In this made-up source every text is a table, so its symbols are usual there.
    rows += [(1000 + i, " | ".join(sentences(120, 10_000).split()), "en", "tables") for i in range(300)]
    rows += [(2000, " | ".join(sentences(120, 10_000).split()), "en", "web"), (2001, None, None, None), (2002, "short", "en", None), (2003, sentences(99, 9999), None, "rare")]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == len(rows)
    assert not got[2000].kept and not got[2000].base_failed and "symbol_rate" in got[2000].failed_rules
    assert got[2001].base_failed and got[2002].base_failed and got[2003].kept
    assert all(got[i].kept and got[1000 + i].kept for i in range(300))


def test_repeated_lines_fail(spark):
    # Made-up pages of ten-word lines; in the last one, a third of the lines are copies.
    def page(i, copies):
        lines = [" ".join(f"w{i}x{k}x{j}" for j in range(10)) for k in range(20)]
        return "\n".join(lines + lines[:copies])

    rows = [(i, page(i, 0), "en", "web") for i in range(300)] + [(300, page(300, 10), "en", "web")]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert "duplicate_line_rate" in got[300].failed_rules and all(got[i].kept for i in range(300))


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).collect() == []
