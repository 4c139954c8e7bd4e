"""The corpus queries over small tables with odd rows, against plain Python."""

import base64
import hashlib
from collections import Counter, defaultdict

import pytest

from lakeledger.llm import queries
from lakeledger.llm.storage import read_table


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in read_table(spark, odd, "documents").collect()}


def test_exact_copies(spark, odd, texts):
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[lower(text)].append(doc)
    expected = {(doc, max(docs), len(docs), doc == max(docs), sha(text)) for text, docs in groups.items() for doc in docs}
    rows = queries.exact_copies(spark, odd).collect()
    assert len(rows) == len(texts) and {tuple(r) for r in rows} == expected


def test_common_lines(spark, odd, texts):
    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    holding = Counter(k for text in texts.values() for k in {key(line) for line in text.split("\n")})
    expected = set()
    for doc, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or holding[key(line)] < 10]
        expected.add((doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert {tuple(r) for r in queries.common_lines(spark, odd).collect()} == expected


def test_page_archive(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, odd, "pages").collect()}
    response = {}
    for page, payload in pages.items():
        response[payload] = max(page, response.get(payload, page))
    expected = {(page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                 "response" if response[payload] == page else "revisit",
                 None if response[payload] == page else response[payload]) for page, payload in pages.items()}
    assert {tuple(r) for r in queries.page_archive(spark, odd).collect()} == expected


def test_learned_scores_on_held_out_documents(spark, odd):
    labels = read_table(spark, odd, "labels")
    for scored, label in ((queries.document_quality, "quality"), (queries.document_toxicity, "toxic")):
        rows = (scored(spark, odd).filter("held_out").join(labels, "doc_id").filter(f"{label} IS NOT NULL")
                .selectExpr(f"predicted = {label} AS right").collect())
        assert sum(r.right for r in rows) >= 0.9 * len(rows) > 0
