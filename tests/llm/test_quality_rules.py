import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from learnlake.llm import quality_rules as rules
from learnlake.llm.quality_rules import BASE_POLICY, CURRENT_POLICY, Policy, Rule
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose
from tests.support.frames import collect_sorted_tuples

# Synthetic texts, each paired with the rules it is expected to fail.
SAMPLES = [
    (generate_prose(1, 100), ""),
    (generate_prose(2, 9), "too_few_words"),
    (generate_prose(3, 10), ""),
    (f"one two three four five {generate_prose(4, 40)} one two three four five", ""),
    (
        f"one two three four five {generate_prose(4, 39)} one two three four five",
        "repeated_passages",
    ),
    (generate_prose(5, 50).replace(" ", " | "), "many_symbols"),
    (" ".join(map(str, range(1000, 1050))), "few_letters"),
    (generate_prose(6, 50).upper(), "mostly_capitals"),
    (" ".join(generate_prose(7, 60).split()) + "\nmenu\nmenu\nmenu", "repeated_lines"),
    (generate_prose(8, 50).replace(" ", "! "), "many_exclamations"),
    (
        generate_prose(9, 50).replace(" ", "ooooooooooo! "),
        "odd_word_length,many_exclamations",
    ),
    (generate_prose(10, 5).upper(), "too_few_words,mostly_capitals"),
]


def compute_expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    documents_df = make_corpus(spark, enumerate(text for text, _ in SAMPLES))
    return rules.write_ledger(
        documents_df, str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def test_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "#é\t", "\n", "\r\n", "𝔘<> "]
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(80)]
    rows += [
        *make_edge_case_rows(),
        (950, generate_prose(1, 30_000) + " " + generate_prose(1, 30_000)),
    ]
    ledger_df = rules.write_ledger(make_corpus(spark, rows), str(tmp_path / "ledger"))
    actual = collect_sorted_tuples(
        ledger_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert Counter(actual) == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_flags_its_sample_and_one_minor_failure_is_allowed(ledger):
    actual = collect_sorted_tuples(
        rules.apply_policy(ledger), "doc_id", "failed_rules", "kept"
    )
    assert [failed_rules for _, failed_rules, _ in actual] == [
        failed_rules for _, failed_rules in SAMPLES
    ]
    assert [doc_id for doc_id, _, kept in actual if kept] == [0, 2, 3, 8, 9]


def test_ablation_counts_documents_recovered_by_removing_each_rule(ledger):
    def collect_accepted(policy):
        return set(
            collect_sorted_tuples(
                rules.apply_policy(ledger, policy).filter("kept"), "doc_id", "n_words"
            )
        )

    expected = []
    baseline_rows = collect_accepted(CURRENT_POLICY)
    for rule in CURRENT_POLICY.rules:
        remaining_rules = {
            severity: tuple(set(getattr(CURRENT_POLICY, severity)) - {rule})
            for severity in ("fatal", "minor")
        }
        recovered_rows = (
            collect_accepted(replace(CURRENT_POLICY, **remaining_rules)) - baseline_rows
        )
        n_failed = sum(rule.name in failed_rules for _, failed_rules in SAMPLES)
        expected.append(
            (
                rule.name,
                n_failed,
                len(recovered_rows),
                sum(n_words for _, n_words in recovered_rows),
            )
        )
    assert collect_sorted_tuples(rules.compute_ablations(ledger)) == sorted(expected)


def test_compares_policy_versions_using_only_ledger(ledger):
    comparison_df = rules.compare_policies(ledger, BASE_POLICY, CURRENT_POLICY).drop(
        "n_words"
    )
    assert collect_sorted_tuples(comparison_df) == [
        (False, False, 3),
        (True, False, 4),
        (True, True, 5),
    ]


def test_apply_policy_raises_when_rule_is_missing_from_ledger(ledger):
    with pytest.raises(Exception, match="lacks a rule of policy version 3"):
        rules.apply_policy(
            ledger, Policy(3, (Rule(62, "too_long", "n_words > 99"),))
        ).collect()


def test_rejects_duplicate_rule_bits(spark, tmp_path):
    with pytest.raises(ValueError, match="share a bit"):
        rules.write_ledger(
            make_corpus(spark, []),
            str(tmp_path / "ledger"),
            [*rules.RULES, Rule(0, "other", "true")],
        )


def test_handles_empty_corpus(spark, tmp_path):
    empty_ledger_df = rules.write_ledger(
        make_corpus(spark, []), str(tmp_path / "ledger")
    )
    assert rules.apply_policy(empty_ledger_df).isEmpty()
    assert collect_sorted_tuples(rules.compute_ablations(empty_ledger_df)) == sorted(
        (rule.name, 0, 0, 0) for rule in rules.RULES
    )
