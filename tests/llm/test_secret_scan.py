"""Secret scans; every credential here is made up for the test."""

import re

from skyfold.llm.secret_scan import BASE_RULES, RULES, Rule, document_secrets, scan_versions
from tests.llm.rows import documents, odd_rows, prose

ACCESS = "AKIA" + "Q7" * 9
TEXTS = [
    f'é\U0001f600 Password = "hunter2hunter2" and {ACCESS}', "token: abc", "secret=token: abcdefgh", "ab12" * 8 + " " + "ab" * 11,
    "api_key='" + "f00d" * 8 + "'", "PASSWD:" + "x" * 70_000, "tokens and ſecret=longenough1", "-----BEGIN RSA PRIVATE KEY-----",
    "https://user:pass-word@host/path", "gho_" + "Az09" * 9, "AKIAshort" + ACCESS[:12],
]


def spans(text):
    out = []
    for kind, rule in enumerate(BASE_RULES, 1):
        for m in re.finditer(rule.pattern.replace("{24,}", "+"), text or "", re.ASCII | (re.IGNORECASE if rule.any_case else 0)):
            if len(m[m.re.groups]) >= rule.least:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def found(frame):
    return sorted((r["doc_id"] or 0, [tuple(s) for s in r["spans"]]) for r in frame.collect())


def test_base_spans_of_every_version(spark, tmp_path):
    rows = odd_rows() + [(None, TEXTS[0])] + [(20 + i, text) for i, text in enumerate(TEXTS)] + [(5, TEXTS[3])]
    got = found(scan_versions(documents(spark, rows), str(tmp_path / "ledger"), rules=BASE_RULES))
    assert got == sorted((doc_id or 0, spans(text)) for doc_id, text, *_ in rows)
    assert sum(len(s) for _, s in got) == 9


def test_only_new_contents_and_rules_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")

    def scanned():
        return sorted((r["blob"], sorted(x.split("-")[0] for x in r["rules"])) for r in spark.read.parquet(ledger).collect())

    versions = [(1, TEXTS[0]), (2, TEXTS[0]), (3, "clean")]
    first = found(scan_versions(documents(spark, versions), ledger, rules=BASE_RULES))
    assert len(scanned()) == 2 and first[0][1] == first[1][1] == spans(TEXTS[0])
    assert found(scan_versions(documents(spark, versions), ledger, rules=BASE_RULES)) == first
    assert len(scanned()) == 2
    versions.append((4, "token=" + "k" * 9))
    scan_versions(documents(spark, versions), ledger, rules=BASE_RULES)
    assert len(scanned()) == 3
    more = (*BASE_RULES[:2], Rule("hex", "[0-9a-f]{3,}", 3), Rule("word", "clean"))
    last = dict(found(scan_versions(documents(spark, versions), ledger, rules=more)))
    assert [rules for _, rules in scanned()].count(["hex", "word"]) == 3
    assert last[3] == [(0, 4, 5)] and last[1] == [s for s in spans(TEXTS[0]) if s[1] < 3]


def test_secrets_known_by_their_form(spark, tmp_path):
    documents(spark, list(enumerate(TEXTS))).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in document_secrets(spark, str(tmp_path)).collect()}
    assert rows[7]["spans"] == "private_key:0:31" and rows[8]["spans"] == "url_password:5:23"
    assert rows[9]["spans"] == "repository_token:0:40" and rows[0]["spans"] == "assign:3:29,access:35:57"
    assert (rows[0]["n_assign"], rows[0]["n_access"], rows[0]["n_hex"]) == (1, 1, 0)


def test_no_documents_and_clean_prose(spark, tmp_path):
    assert scan_versions(documents(spark, []), str(tmp_path / "a")).count() == 0
    clean = scan_versions(documents(spark, [(i, prose(i)) for i in range(5)]), str(tmp_path / "b"), rules=RULES)
    assert all(r["spans"] == [] for r in clean.collect())
