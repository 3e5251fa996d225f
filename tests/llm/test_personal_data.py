"""Test PII spans against regexes and disclosure against manual calculations. All PII is fictitious."""

import hashlib
import math
import re
from collections import Counter
from itertools import product

import pytest
import regex
from pyspark.sql.functions import col

from riskframe.llm import queries
from riskframe.llm.identifiers import find_identifier_spans
from riskframe.llm.personal_data import SanitisationPolicy, find_disclosures, sanitise
from riskframe.llm.spans import format_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import collect_dicts, collect_tuples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted_digits) % 10 == 0
    )


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

CORPUS = [
    "Write to Zorbek at zq@mail.example about the quince harvest",
    "😀 ZORBEK (ZQ@mail.example) sells the quince and xylitol",
    "the xylitol comes from zq@mail.example",
    "an unrelated host is 10.0.0.1",
    *(f"the quiet zoo number {number}" for number in range(40)),
]


def expected_base_spans(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(KINDS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return ",".join(entry for *_, entry in sorted(spans))


def expected_term_spans(text, disclosing_forms):
    def classify_term(term):
        return (
            "removed"
            if len(term) <= 3 or f"{term[:3]}…" in disclosing_forms
            else "generalised"
        )

    return ",".join(
        f"{classify_term(match[0].lower())}:{match.start()}:{match.end()}"
        for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text or "")
        if match[0].lower() in disclosing_forms
    )


def collect_spans(spark, texts):
    spans_col = format_spans(find_identifier_spans(col("text"))).alias("spans")
    return [
        spans
        for _, spans in collect_tuples(
            documents(spark, texts).select("doc_id", spans_col)
        )
    ]


def test_identifier_spans_match_reference_regexes(spark, rng):
    parts = [
        *"  ..--@+()a0😀\n",
        "1.2",
        ".3.4",
        "256",
        "0" * 12,
        "a@b.c",
        "+1 (555) 010-9999",
    ]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "٣", "9" * 12]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    texts += [None, "", "a@b.c_d@e.f", "+4111111111117 1.1.1.1.1.1.1.1"]
    assert collect_spans(spark, texts) == [expected_base_spans(text) for text in texts]


def test_long_runs_and_many_matches_take_linear_time(spark):
    texts = ["a" * 10**6 + "@", "1" * 10**6 + ".", "1 " * 10**5, "a@" + "b." * 10**5]
    *long_run_spans, repeated_email_spans = collect_spans(
        spark, [*texts, "é a@b.c" * 30_000]
    )
    assert long_run_spans == ["", "", "", "email:0:200001"]
    assert repeated_email_spans == ",".join(
        f"email:{offset + 2}:{offset + 7}" for offset in range(0, 210_000, 7)
    )


def test_disclosure_is_pmi_normalised_by_information_content(spark):
    disclosures = find_disclosures(
        documents(spark, CORPUS), SanitisationPolicy(max_disclosure=-1)
    )
    email_disclosures = disclosures.where("entity = 'email:zq@mail.example'")
    actual = {
        row["form"]: row["disclosure"] for row in collect_dicts(email_disclosures)
    }
    prior = 3 / 44

    def expected_score(joint_count, form_count):
        return math.log(joint_count / form_count / prior) / -math.log(prior)

    full_disclosures = dict.fromkeys(["zorbek", "zor…", "quince", "xylitol", "xyl…"], 1)
    singleton_forms = (
        "write wri… to at about abo… harvest har… sells sel… and comes com… from fro…"
    )
    full_disclosures |= dict.fromkeys(singleton_forms.split(), 1)
    assert actual == pytest.approx(
        {
            **full_disclosures,
            "qui…": expected_score(2, 42),
            "the": expected_score(3, 43),
        }
    )
    ip_context_forms = sorted(["an", "unrelated", "unr…", "host", "hos…", "is"])
    assert collect_tuples(disclosures.exceptAll(email_disclosures)) == [
        ("ip:10.0.0.1", f, 1) for f in ip_context_forms
    ]


@pytest.mark.parametrize("copies", [1, 5])
def test_sanitises_unique_name_cooccurring_with_rare_identifier(spark, copies):
    clean_texts = [f"write to us at desk {number}" for number in range(20)] + [
        "Velmora is at home"
    ]
    result = sanitise(
        documents(spark, clean_texts + ["write to Zorbek at zq@mail.example"] * copies)
    )
    texts = [text for _, text in collect_tuples(result, "doc_id", "sanitised_text")]
    assert texts == clean_texts + ["write to  at <EMAIL>"] * copies


def test_sanitises_name_regardless_of_distance_from_identifier(spark):
    body = "the quiet zoo " * 50
    result = sanitise(documents(spark, [f"Zorbek\n{body}zq@mail.example", *CORPUS[4:]]))
    texts = [text for _, text in collect_tuples(result, "doc_id", "sanitised_text")]
    assert texts == [f"\n{body}<EMAIL>", *CORPUS[4:]]


def test_sanitises_disclosing_name_in_text_without_identifiers(spark, either_size):
    texts = ["the Zorbek zoo", *["Zorbek zq@mail.example"] * 9, *CORPUS[4:]]
    result = sanitise(documents(spark, texts))
    sanitised = [text for _, text in collect_tuples(result, "doc_id", "sanitised_text")]
    assert sanitised == ["the  zoo", *[" <EMAIL>"] * 9, *CORPUS[4:]]


def test_skips_texts_without_identifiers_when_everywhere_is_false(spark):
    texts = ["the Zorbek zoo", *["Zorbek zq@mail.example"] * 9, *CORPUS[4:]]
    result = sanitise(
        documents(spark, texts), SanitisationPolicy(everywhere=False)
    ).where("doc_id < 2")
    assert collect_tuples(result, "doc_id", "sanitised_text") == [
        (0, "the Zorbek zoo"),
        (1, " <EMAIL>"),
    ]


@pytest.mark.parametrize("threshold", [0.5, 1])
def test_disclosures_match_brute_force_cooccurrence_counts(spark, rng, threshold):
    rows = []
    for _ in range(80):
        emails = {f"p{rng.randrange(40)}@mail.example" for _ in range(rng.randrange(4))}
        terms = {f"w{rng.randrange(rng.randint(1, 100))}" for _ in range(8)}
        rows += [(sorted(emails), sorted(terms))] * rng.randint(1, 3)
    rows += [(["a@mail.example", "b@mail.example"], ["w0", "zq"])]
    doc_counts = Counter(value for emails, terms in rows for value in emails + terms)
    expected = {}
    for (email, term), joint_count in Counter(
        pair for row in rows for pair in product(*row)
    ).items():
        score = 1 - math.log(joint_count / doc_counts[term]) / math.log(
            doc_counts[email] / len(rows)
        )
        if round(score, 9) >= threshold:
            expected[f"email:{email}", term] = score

    docs = documents(
        spark, [" ".join([*terms, "-" * 200, *emails]) for emails, terms in rows]
    )
    actual = collect_tuples(
        find_disclosures(docs, SanitisationPolicy(max_disclosure=threshold))
    )
    assert len(actual) == len(expected) > 0
    assert {(entity, form): score for entity, form, score in actual} == pytest.approx(
        expected
    )


def test_removes_all_names_from_large_contact_list(spark):
    page = "".join(
        f"the n{number} p{number}@mail.example\n" for number in range(10_000)
    )
    result = sanitise(documents(spark, [page, *CORPUS[4:]])).where("doc_id = 0")
    assert collect_tuples(result, "sanitised_text") == [("the  <EMAIL>\n" * 10_000,)]


def test_smoothing_reduces_low_count_scores_most(spark):
    disclosures = find_disclosures(
        documents(spark, CORPUS), SanitisationPolicy(max_disclosure=-1, smoothing=1)
    )
    actual = {row["form"]: row["disclosure"] for row in collect_dicts(disclosures)}
    prior = 3 / 44
    for form, count in (("harvest", 1), ("zorbek", 2)):
        expected = math.log((count + prior) / (count + 1) / prior) / -math.log(prior)
        assert actual[form] == pytest.approx(expected)
    assert actual["harvest"] < actual["zorbek"] < 1


def test_generalises_or_removes_disclosing_terms(spark, either_size):
    result = sanitise(
        documents(spark, CORPUS), SanitisationPolicy(broader={"xylitol": "number"})
    )
    assert [text for _, text in collect_tuples(result, "doc_id", "sanitised_text")] == [
        "    <EMAIL>  the qui… ",
        "😀  (<EMAIL>)  the qui…  number",
        "the number   <EMAIL>",
        "    <IP>",
        *CORPUS[4:],
    ]
    spans = result.where("doc_id = 1").select(format_spans(col("pii_spans"))).first()[0]
    assert spans == (
        "removed:2:8,email:10:25,removed:27:32,generalised:37:43,removed:44:47,generalised:48:55"
    )


def test_protects_named_entities_across_all_documents(spark):
    texts = [f"Grey Pox {number} needs velmorin" for number in range(9)] + [
        "she takes velmorin"
    ]
    policy = SanitisationPolicy(
        protected=["grey pox"], broader={"velmorin": "zoo"}, everywhere=True
    )
    result = sanitise(documents(spark, texts + CORPUS[4:]), policy).where(
        "doc_id in (0, 9)"
    )
    assert collect_tuples(result, "sanitised_text") == [
        ("<PROTECTED> 0  zoo",),
        ("she takes zoo",),
    ]


def test_handles_edge_cases_duplicates_and_clashing_columns(spark):
    duplicate_text = "Zorbek has +4111111111119 and no more"
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (50, duplicate_text),
            (50, duplicate_text),
            (None, duplicate_text),
        ],
    )
    result = sanitise(with_clashing_columns(docs, "pii_spans", "mentions"))
    for row in collect_dicts(result):
        expected = "  <PHONE> and no " if row["text"] == duplicate_text else row["text"]
        assert row["sanitised_text"] == expected
    assert_other_columns_preserved(result)
    assert sanitise(documents(spark, [])).count() == 0


def test_query_preserves_base_spans_and_uses_no_python_udfs(
    spark, sample_dir, sample_texts
):
    result = queries.personal_data_spans(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", result._jdf.queryExecution().toString())
    disclosures = find_disclosures(documents(spark, list(sample_texts.items())))
    disclosing_forms = {row["form"] for row in collect_dicts(disclosures)}
    for row in collect_dicts(result):
        expected = expected_base_spans(sample_texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            expected.count(kind) for kind in KINDS
        ]
        if expected:
            assert set(expected.split(",")) <= set(row["spans"].split(","))
        else:
            assert row["spans"] == expected_term_spans(
                sample_texts[row["doc_id"]], disclosing_forms
            )
