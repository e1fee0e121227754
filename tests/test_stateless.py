"""Row transforms: tokenizing, guards, parsing, tags and routing."""

from __future__ import annotations

from eventlens.operators import stateless as st


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "seq long, value string")


def test_comma_tokenize_follows_string_split(spark):
    lines = _lines(spark, ["a,b,a", "a,,b,,", ",a", ",,", "", "a,pk", None, "x\n,", " pk ,PK"])
    got = {}
    for r in st.comma_tokenize(lines).collect():
        got.setdefault(r.seq, []).append((r.pos, r.token))
    tokens = {k: [t for _, t in sorted(v)] for k, v in got.items()}
    assert tokens == {
        0: ["a", "b", "a"],
        1: ["a", "", "b"],
        2: ["", "a"],
        4: [""],
        5: ["a", "pk"],
        7: ["x\n"],
        8: [" pk ", "PK"],
    }


def test_poison_guard_only_rejects_the_whole_line(spark):
    lines = _lines(spark, ["pk", "a,pk", "pk,", " pk", "PK", None])
    assert sorted(r.seq for r in st.poison_guard(lines).collect()) == [1, 2, 3, 4, 5]
    assert [r.seq for r in st.poison_rejects(lines).collect()] == [0]


def test_fail_on_poison_names_first_bad_seq(spark):
    lines = spark.createDataFrame([(5, "a"), (9, "pk"), (7, "pk")], "seq long, value string")
    try:
        st.fail_on_poison(lines)
    except st.PoisonLineError as e:
        assert "seq 7" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_labelled_parse_and_odd_filter(spark):
    lines = _lines(
        spark,
        ["random : 7", "random : 42", "random : -3", "gauge : 5 : extra", ": 5", "random 7", "random:+09",
         "x : 12a", "random : 99999999999", "", None, "a:", "a: :"],
    )
    parsed = {r.seq: r.n for r in st.labelled_value_parse(lines).collect()}
    assert parsed == {0: 7, 1: 42, 2: -3, 3: 5, 4: 5, 6: 9}
    odd = sorted(r.seq for r in st.odd_filter(st.labelled_value_parse(lines)).collect())
    assert odd == [0, 3, 4, 6]


def test_pair_sum_widens(spark):
    pairs = spark.createDataFrame([(1, 2), (3, 4), (2147483647, 1), (None, 1)], "a int, b int")
    assert [r.total for r in st.pair_sum(pairs).collect()] == [3, 7, 2147483648, None]


def test_prefix_and_sign_split(spark):
    df = _lines(spark, ["hello", None])
    assert [r.value for r in st.prefix_tag(df).orderBy("seq").collect()] == ["pjw-hello", None]
    seeds = spark.createDataFrame([(0, 1), (1, -4), (2, 0), (3, None)], "seq long, value long")
    assert {r.seq: r.branch for r in st.sign_split(seeds).collect()} == {0: "positive", 1: "non_positive", 2: "non_positive"}


def test_epoch_text_to_reading(spark):
    lines = _lines(spark, [" 1000 ", "abc", "12.5", "1e3", "0x1F", "NaN", "", None, "99999999999999999999", "-5"])
    got = {r["seq"]: (r["id"], r["count"], r["occurTime"]) for r in st.epoch_text_to_reading(lines).collect()}
    assert got == {0: ("a", 1, 1000), 9: ("a", 1, -5)}
