"""Formatting and reading back. All conversations here are made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from tabprep.llm.chat_template import CONTROLS, TURNS, TemplateError, _Parser, compile_template, escape, fold, format_conversations, formatting_report, read_turns, unescape

HARD = ["", "\\", "\\\\### ", r"\### Assistant: </turn> ok", "</turn</turn>", "#### : : \\", "a: b\n### user: x</turn>\n", "\U0001f600é", "{{ 1 }}{% if %}"]


def test_language():
    render = compile_template('{% for m in turns %}{% if m.a == "x" and not m.b %}A{% elif m.b %}{{ m.b | upper }}{% else %}-{% endif %}{% endfor %}{% generation %}{{ "n" ~ 1 ~ k.z }}{% endgeneration %}!')
    assert render({"turns": [{"a": "x"}, {"b": "q"}, {}]}) == ("AQ-n1!", [(3, 5)])
    assert fold(_Parser('a{{ "b" ~ ("c" | upper) }}{% if 1 == 1 %}d{% endif %}').block()[0], CONTROLS) == ("constant", "abCd")


@pytest.mark.parametrize("source", ["{{ a.__class__ }}{% x %}", "{% for a %}{% endfor %}", "{% if a %}", "{{ a | system }}", "{{ a b }}", "{{ }}", "{{ a(1) }}", "{{ (a }}"])
def test_rejected(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_python_attributes_are_out_of_reach():
    assert compile_template("{{ a.__class__ }}")({"a": {}}) == ("", [])


def test_reads_back_what_it_wrote():
    for role in HARD:
        for text in HARD:
            assert unescape(escape(text, CONTROLS)) == text
            turns = [{"role": role, "text": text}, {"role": "assistant", "text": text}]
            formatted, learned = compile_template(TURNS)({"turns": turns})
            assert read_turns(formatted) == [(t["role"], t["text"]) for t in turns]
            assert unescape("".join(formatted[a:b] for a, b in learned[-1:])) == text


def test_tables(spark, data_root):
    rows = [(1, 1, "assistant", t) for t in HARD] + [(1, 0, None, None), (None, None, "user", "x"), (2, 5, "user", "a"), (2, 5, "user", "a")]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in formatting_report(turns).collect()}
    first = [("", ""), *(("assistant", t) for t in sorted(HARD, key=str.encode))]
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in first).encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256("".join(t for _, t in first).encode()).hexdigest()
    assert got[2].n_turns == 2 and got[2].loss_chars == 0 and got[None].n_turns == 1
    assert format_conversations(turns.limit(0)).count() == 0
    whole = spark.read.parquet(f"{data_root}/odd/conversations.parquet")
    assert formatting_report(whole).agg({"n_turns": "sum"}).first()[0] == whole.count()
