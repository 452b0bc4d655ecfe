"""Test tokenizer fertility rules against brute-force and hand-computed results. Prose and noise are synthetic."""

from __future__ import annotations

import base64
import math
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from storepulse.llm import queries
from storepulse.llm.fertility import QualityBounds, apply_quality_rules
from storepulse.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    sort_records,
    generate_words,
    run_corpus_sql,
    split_words,
)
from tests.support import rows

ENGLISH = "The committee met on Tuesday to discuss next year's budget, and after a long debate it agreed to spend more."
RUSSIAN = "Комитет собрался во вторник, чтобы обсудить бюджет на следующий год, и после споров решил тратить больше."
HINDI = "समिति ने अगले साल के बजट पर चर्चा करने के लिए मंगलवार को बैठक की और लंबी बहस के बाद सहमति जताई"
COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_counts_match_brute_force(spark):
    fragments = ["a ", "b ", "A ", "#<\n", "\n", " \n", "é\xa0\r\n"]
    random_rows = [
        (100 + seed, "".join(random.Random(seed).choices(fragments, k=seed)))
        for seed in range(150)
    ]
    boundary_rows = [
        (
            300 + size,
            " ".join(
                generate_words(0, 5)
                + generate_words(1, size - 10)
                + generate_words(0, 5)
            ),
        )
        for size in (49, 50)
    ]
    records = [*EDGE_CASE_ROWS, *random_rows, *boundary_rows]
    result = apply_quality_rules(
        corpus(spark, records), queries.FERTILITY_VOCABULARIES
    ).toArrow()
    assert rows(result, *COUNT_COLUMNS) == sort_records(
        (doc_id, *compute_expected_base_counts(text)) for doc_id, text in records
    )
    assert (True, True) not in rows(result, "base_failed", "kept")


def test_metrics_match_per_word_sentencepiece_encoding(spark):
    vocabulary = queries.FERTILITY_VOCABULARIES[0]
    text = f"{ENGLISH} \U00013000\U00013001 {RUSSIAN}"
    tokenizer = SentencePieceProcessor(model_proto=read_vocabulary(vocabulary))
    ids = sum(tokenizer.encode(split_words(text)), [])
    entropy = -sum(
        count / len(ids) * math.log2(count / len(ids))
        for count in Counter(ids).values()
    )
    expected = (
        len(text.replace(" ", "")) / len(ids),
        sum(tokenizer.is_byte(ids)) / len(ids),
        entropy,
    )
    result = apply_quality_rules(
        corpus(spark, [(0, text)]).select("doc_id", "text"), [vocabulary]
    )
    assert expected[1] > 0
    assert rows(result, "chars_per_token", "fallback_share", "token_entropy") == [
        pytest.approx(expected)
    ]


def test_applies_quality_bounds_per_script(spark):
    rng = random.Random(0)
    base64_text = " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(30)
    )
    garbled_text = " ".join(
        "a" + chr(rng.randrange(0x13000, 0x13400)) for _ in range(30)
    )
    spam_text = " ".join(
        rng.choices(
            "buy cheap shoes now best price sale top deal free fast new hot big".split(),
            k=200,
        )
    )
    texts = [ENGLISH, RUSSIAN, HINDI, base64_text, garbled_text, spam_text]
    docs = corpus(spark, [(n, text, "en") for n, text in enumerate(texts)])
    assert rows(
        apply_quality_rules(docs, queries.FERTILITY_VOCABULARIES),
        "doc_id",
        "script",
        "kept",
        "reason",
    ) == [
        (0, "latin", True, None),
        (1, "cyrillic", True, None),
        (2, "devanagari", True, None),
        (3, "latin", False, "short tokens"),
        (4, "latin", False, "byte fallback"),
        (5, "latin", False, "low entropy"),
    ]


def test_language_bounds_override_script_bounds(spark):
    docs = corpus(spark, [(0, ENGLISH, "xx"), (1, ENGLISH, "yy"), (2, ENGLISH, None)])
    result = apply_quality_rules(
        docs, queries.FERTILITY_VOCABULARIES, {("xx", "latin"): QualityBounds(1, 2, 1)}
    )
    assert rows(result, "doc_id", "reason") == [
        (0, "long tokens"),
        (1, None),
        (2, None),
    ]


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    labels = dict(rows(run_corpus_sql(data_dir, "SELECT doc_id, quality FROM labels")))
    predictions = rows(
        queries.quality_verdicts(spark, str(data_dir)).where("NOT base_failed"),
        "doc_id",
        "kept",
    )
    confusion_matrix = Counter(
        (labels[doc_id], kept) for doc_id, kept in predictions if doc_id in labels
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
    )
