"""Test quality metrics against a Python reference, plus rule ordering and short-circuiting."""

import re
from collections import Counter
from random import Random

from pyspark.sql.functions import assert_true, isnotnull, repeat, sha2

from stakescope.llm import quality, queries
from stakescope.llm.frames import in_fold
from stakescope.llm.quality import RULES, Rule
from tests.llm.corpus import (
    assert_rows_equal,
    documents,
    make_edge_case_rows,
    generate_random_text,
    split_on_whitespace,
    read_table_rows,
)
from tests.rows import frame

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_rows(spark):
    rng, parts = Random(2), ["a ", "b ", "a\n", "#<\n", " \n", "😀\t"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(parts, k=n))) for n in range(40)
    ]
    rows.append((-1, "again and " * 40_000))
    evaluated_df = quality.evaluate_quality(
        documents(spark, rows), report=METRIC_COLUMNS
    )
    expected = [
        (doc_id, *reference_quality_metrics(text), "extra") for doc_id, text in rows
    ]
    assert_rows_equal(
        evaluated_df.select("doc_id", *METRIC_COLUMNS, "words").collect(), expected
    )
    assert quality.filter_by_quality(documents(spark, [])).collect() == []


def test_each_rule_rejects_matching_text_and_prose_passes(spark):
    # The low-quality text and insults are synthetic test data.
    lines = [generate_random_text(Random(seed), 10) for seed in range(8)]
    valid_text = "\n".join(lines)
    examples = [
        (None, valid_text),
        (None, generate_random_text(Random(0), 50)),
        (None, f"{valid_text} take out the trash"),
        ("too_short", generate_random_text(Random(0), 49)),
        ("too_short", None),
        ("repeated_phrases", f"{valid_text} {valid_text}"),
        ("odd_word_length", valid_text.replace(" ", "abcdefgh ")),
        ("symbols", valid_text.replace(" ", "# ")),
        ("shouting", valid_text.upper()),
        ("few_letters", " ".join(str(1_000 + n) for n in range(80))),
        (
            "repeated_lines",
            valid_text
            + "".join(f"\nmore\nmore\nmore\n{word}x" for word in lines[0].split()),
        ),
        ("bullet_list", "\n".join(f"• {line}" for line in lines)),
        ("teasers", "...\n".join(lines)),
        ("abusive", f"{valid_text} you stupid Idiots"),
    ]
    docs_df = documents(
        spark, [(n, text, reason) for n, (reason, text) in enumerate(examples)], "why"
    )
    results = quality.apply_cascade(docs_df, RULES).collect()
    assert [row.rejected_by for row in results] == [row.why for row in results]
    assert_rows_equal(
        quality.filter_by_quality(docs_df).collect(),
        docs_df.where("why IS NULL").collect(),
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_predicate(text):
        return sha2(repeat(text, 20_000), 512) != ""

    rules = [
        Rule("never", lambda metrics: metrics["n_words"] < 0),
        Rule(
            "costly",
            lambda metrics: expensive_predicate(metrics["text"])
            & (metrics["n_words"] < 40),
        ),
        Rule("cheap", lambda metrics: metrics["n_words"] < 30),
    ]
    docs_df = documents(
        spark, [(n, generate_random_text(Random(n), n)) for n in range(10, 60)]
    )
    profiles = [
        (profile.rule.name, profile.rejected_share)
        for profile in quality.profile_rules(docs_df, rules)
    ]
    assert profiles == [("cheap", 0.4), ("costly", 0.6), ("never", 0.0)]


def test_cascade_short_circuits_after_first_rejection(spark):
    asserting_rule = Rule(
        "trap", lambda metrics: isnotnull(assert_true(metrics["n_words"] >= 50))
    )
    docs_df = documents(spark, [(1, "short"), (2, generate_random_text(Random(0), 60))])
    evaluated_df = quality.apply_cascade(docs_df, [RULES[0], asserting_rule]).select(
        "doc_id", "rejected_by"
    )
    assert_rows_equal(evaluated_df.collect(), [(1, "too_short"), (2, None)])


def test_query_uses_no_python_udfs_and_matches_labels(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", result._jdf.queryExecution().toString())
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        n_words, *_, n_repeat_words = metrics = reference_quality_metrics(text)
        assert rows_by_id[doc_id][1:7] == (
            *metrics,
            n_words < 50 or 2 * n_repeat_words > n_words,
        )
        assert not (rows_by_id[doc_id].base_failed and rows_by_id[doc_id].kept)

    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    clean_rows = [
        rows_by_id[key]
        for key, is_high_quality, is_toxic in labels
        if is_high_quality and not is_toxic
    ]
    assert all(row.kept or row.base_failed for row in clean_rows)
    assert not any(
        rows_by_id[key].kept
        for key, is_high_quality, _ in labels
        if not is_high_quality
    )


def test_learns_only_terms_shared_by_many_distinct_toxic_texts(spark):
    # The insults are synthetic test data.
    rng = Random(8)
    duplicated_text = generate_random_text(rng, 200)
    toxic_texts = [
        f"{generate_random_text(rng, 60)} everyday Größkopf, {generate_random_text(rng, 9)} blorg!"
        for _ in range(12)
    ]
    toxic_texts += [f"{duplicated_text} {n}" for n in range(30)]
    texts = toxic_texts + [
        f"everyday {generate_random_text(rng, 60)}" for _ in range(100)
    ]
    docs_df = documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    label_rows = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    label_rows += [
        (0, 0),
        (1, 1),
        (2, None),
        *[(doc_id, 0) for doc_id, _ in make_edge_case_rows()],
    ]
    labels_df = frame(spark, label_rows, "doc_id long, toxic long")

    assert quality.learn_abusive_terms(docs_df, labels_df) == ["blorg", "größkopf"]
    assert quality.learn_abusive_terms(docs_df, labels_df, most_terms=1) == ["blorg"]
    assert quality.learn_abusive_terms(docs_df, labels_df, sample_rows=5) == []
    assert quality.learn_abusive_terms(docs_df, labels_df.where("toxic = 1")) == []
    assert quality.learn_abusive_terms(docs_df, labels_df.limit(0)) == []


def test_learned_terms_detect_held_out_non_english_toxic_documents(spark, large_dir):
    docs_df, labels_df = (
        queries.read_table(spark, large_dir, table) for table in ("documents", "labels")
    )
    is_held_out = in_fold(4, 3)
    rule = quality.abuse_rule(
        quality.learn_abusive_terms(docs_df, labels_df.where(~is_held_out))
    )
    holdout_df = docs_df.join(
        labels_df.where(is_held_out).where("quality = 1"), "doc_id"
    )
    rows = (
        quality.apply_cascade(holdout_df, [rule])
        .select("toxic", "lang", "rejected_by")
        .collect()
    )
    assert not any(row.rejected_by for row in rows if not row.toxic)
    detected = [bool(row.rejected_by) for row in rows if row.toxic and row.lang != "en"]
    assert sum(detected) >= 0.8 * len(detected) > 0
