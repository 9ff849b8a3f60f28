"""Model-versus-rule comparison: similarity, ledger round trip, top divergences."""

from __future__ import annotations

import difflib
import random

from courtwire.operators import shadow as sh
from courtwire.sources import tables as tb


def _ratio(a: str, b: str) -> float:
    return difflib.SequenceMatcher(None, a, b).ratio()


def test_similarity_matches_difflib(spark):
    rnd = random.Random(3)
    words = ["bloqueio", "conta", "valor", "saldo", "cartão", "R$", "10,00", "não", "há"]
    pairs = [(" ".join(rnd.choices(words, k=rnd.randrange(0, 12))),
              " ".join(rnd.choices(words, k=rnd.randrange(0, 12)))) for _ in range(60)]
    # A long repetitive text triggers difflib's junk heuristic (200 characters or more).
    long = "abc " * 80
    pairs += [("x" + long, long), (long, "x" + long), ("tide", "diet"), ("diet", "tide"), ("", ""), ("a", "")]
    df = spark.createDataFrame(pairs, "text string, rule_text string")
    got = sh.similarity(df).select("text", "rule_text", "similarity_value").collect()
    for r in got:
        want = 1.0 if r["text"] == r["rule_text"] else (
            0.0 if not r["text"] or not r["rule_text"] else _ratio(r["text"], r["rule_text"]))
        assert abs(r["similarity_value"] - want) < 1e-12, (r["text"], r["rule_text"])


def test_ledger_export_reports_missing_columns(spark):
    import tempfile

    # A made-up short export: only a few of the 42 columns, one cell left empty.
    folder = tempfile.mkdtemp(prefix="short-export-")
    with open(f"{folder}/ledger.csv", "w", encoding="utf-8") as f:
        f.write('trace_id,notice_id,code,status\n"PP-AAAA-0001","n1","4 | 2",""\n')
    rows, missing = tb.read_ledger_export(spark, folder)
    assert "rule_code" in missing and "text" in missing and "code" not in missing
    r = rows.first()
    assert (r["trace_id"], r["code"], r["status"], r["rule_code"]) == ("PP-AAAA-0001", "4 | 2", "", "")
    assert len(rows.columns) == len(tb.LEDGER_COLUMNS)
