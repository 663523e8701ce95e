"""Formats conversations with a small sandboxed template language.

A template is text with ``{{ expression }}`` and ``{% statement %}`` parts. It is
parsed to a syntax tree, constant parts are folded, and the rest becomes nested
Python closures. Templates see the values they are given and the filters below,
nothing else: ``a.b`` looks up a key and never a Python attribute.

Statements: ``for x in list``, ``if`` / ``elif`` / ``else``, and ``generation``,
which marks what a model should learn to write. Expressions: texts, numbers,
names, ``a.b``, ``a ~ b``, ``==``, ``!=``, ``not``, ``and``, ``or``, ``x | filter("argument")``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.frames import sha256_of, type_of

CONTROLS = ("### ", ": ", "</turn>")
TURNS = (
    '{% for turn in turns %}{{ "###" ~ " " }}{{ turn.role | escape }}{{ ": " }}'
    '{% if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}'
    "</turn>\n{% endfor %}"
)


class TemplateError(ValueError):
    """The template breaks a rule of the language."""


def escape(text: str, controls: tuple[str, ...]) -> str:
    """Puts a backslash before every backslash and every place where a control string starts."""
    return re.sub("(?=" + "|".join(map(re.escape, ("\\", *controls))) + ")", r"\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


_TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[~|().,])|(\S))""", re.DOTALL)


class _Parser:
    """Turns source text into tuples: (kind, parts...)."""

    def __init__(self, source: str):
        self.parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.DOTALL)
        self.at = 0

    def block(self, ends: tuple[str, ...] = ()) -> tuple[tuple, str]:
        """Statements up to one of these tags, and that tag's text."""
        body: list[tuple] = []
        while self.at < len(self.parts):
            part = self.parts[self.at]
            self.at += 1
            if part.startswith("{{"):
                body.append(self.expression(part[2:-2]))
            elif part.startswith("{%"):
                tag = part[2:-2].strip()
                word = tag.split(" ", 1)[0]
                if word in ends:
                    return ("all", *body), tag
                body.append(self.statement(word, tag[len(word) :].strip()))
            elif part:
                body.append(("constant", part))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return ("all", *body), ""

    def statement(self, word: str, rest: str) -> tuple:
        if word == "generation":
            return "generation", self.block(("endgeneration",))[0]
        if word == "for":
            match = re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)
            if not match:
                raise TemplateError(f"for needs a name and a list, not {rest!r}")
            return "for", match[1], self.expression(match[2]), self.block(("endfor",))[0]
        if word == "if":
            body, tag = self.block(("elif", "else", "endif"))
            if tag.startswith("elif"):
                other = self.statement("if", tag[4:].strip())
            else:
                other = self.block(("endif",))[0] if tag == "else" else ("constant", "")
            return "if", self.expression(rest), body, other
        raise TemplateError(f"unknown statement {word!r}")

    def expression(self, text: str) -> tuple:
        self.tokens = [m.groups() for m in _TOKEN.finditer(text.rstrip())]
        tree = self.joined(("or",), lambda: self.joined(("and",), self.negated))
        if self.tokens:
            raise TemplateError(f"unexpected {next(filter(None, self.tokens[0]))!r}")
        return tree

    def next_is(self, *words: str) -> str | None:
        if self.tokens and (self.tokens[0][3] in words or self.tokens[0][2] in words):
            return next(filter(None, self.tokens.pop(0)))
        return None

    def joined(self, words: tuple[str, ...], inner: Callable[[], tuple]) -> tuple:
        tree = inner()
        while word := self.next_is(*words):
            tree = (word, tree, inner())
        return tree

    def negated(self) -> tuple:
        if self.next_is("not"):
            return "not", self.negated()
        return self.joined(("==", "!="), lambda: self.joined(("~",), self.filtered))

    def filtered(self) -> tuple:
        tree = self.value()
        while self.next_is("|"):
            name, given = self.tokens.pop(0)[2] if self.tokens else None, []
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            if self.next_is("("):
                given.append(self.value())
                while self.next_is(","):
                    given.append(self.value())
                if not self.next_is(")"):
                    raise TemplateError("missing )")
            tree = ("filter", name, tree, *given)
        return tree

    def value(self) -> tuple:
        if self.next_is("("):
            tree = self.joined(("or",), lambda: self.joined(("and",), self.negated))
            if not self.next_is(")"):
                raise TemplateError("missing )")
            return tree
        if not self.tokens:
            raise TemplateError("an expression ends too early")
        text, number, name, _, _ = self.tokens.pop(0)
        if text:
            return "constant", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), text[1:-1])
        if number:
            return "constant", int(number)
        if name in ("true", "false", "none"):
            return "constant", {"true": True, "false": False, "none": None}[name]
        if not name:
            raise TemplateError("a value is missing")
        tree = ("name", name)
        while self.next_is("."):
            if not self.tokens or not self.tokens[0][2]:
                raise TemplateError("a key is missing after the dot")
            tree = ("key", tree, self.tokens.pop(0)[2])
        return tree


FILTERS: dict[str, Callable] = {"trim": str.strip, "lower": str.lower, "upper": str.upper, "escape": escape}
OPERATORS: dict[str, Callable] = {"~": lambda a, b: _text(a) + _text(b), "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "or": lambda a, b: a or b, "and": lambda a, b: a and b, "not": lambda a: not a}


def _text(value) -> str:
    return "" if value is None else str(value)


def fold(tree: tuple, controls: tuple[str, ...]) -> tuple:
    """Evaluates what doesn't depend on the values, and joins neighbouring texts."""
    kind = tree[0]
    if kind in ("constant", "name"):
        return tree
    tree = tuple(fold(x, controls) if isinstance(x, tuple) else x for x in tree)
    if kind == "all":
        out: list[tuple] = []
        for x in (y for part in tree[1:] for y in (part[1:] if part[0] == "all" else [part])):
            if x[0] == "constant" and out and out[-1][0] == "constant":
                out[-1] = ("constant", _text(out[-1][1]) + _text(x[1]))
            else:
                out.append(x)
        return out[0] if len(out) == 1 else ("all", *out)
    if kind == "if" and tree[1][0] == "constant":
        return tree[2] if tree[1][1] else tree[3]
    given = tree[2:] if kind == "filter" else tree[1:]
    if (kind in OPERATORS or kind == "filter") and all(x[0] == "constant" for x in given):
        return "constant", _value(tree, controls)({})
    return tree


def _value(tree: tuple, controls: tuple[str, ...]) -> Callable[[dict], object]:
    """A closure that evaluates an expression."""
    kind, *rest = tree
    if kind == "constant":
        return lambda env: rest[0]
    if kind == "name":
        return lambda env: env.get(rest[0])
    if kind == "key":
        inner = _value(rest[0], controls)
        return lambda env: (inner(env) or {}).get(rest[1])
    parts = [_value(x, controls) for x in rest if isinstance(x, tuple)]
    if kind == "filter":
        apply, first = FILTERS[rest[0]], parts[0]
        if rest[0] == "escape":
            return lambda env: escape(_text(first(env)), (*controls, *(p(env) for p in parts[1:])))
        return lambda env: apply(_text(first(env)), *(p(env) for p in parts[1:]))
    if kind in ("and", "or"):
        a, b = parts
        return (lambda env: a(env) and b(env)) if kind == "and" else (lambda env: a(env) or b(env))
    apply = OPERATORS[kind]
    return lambda env: apply(*(p(env) for p in parts))


class _Page:
    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.learned: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _writer(tree: tuple, controls: tuple[str, ...]) -> Callable[[dict, _Page], None]:
    """A closure that writes what a statement renders to."""
    kind, *rest = tree
    if kind == "all":
        parts = [_writer(x, controls) for x in rest]

        def write_all(env, page):
            for part in parts:
                part(env, page)

        return write_all
    if kind == "for":
        name, items, body = rest[0], _value(rest[1], controls), _writer(rest[2], controls)

        def write_each(env, page):
            for item in items(env) or ():
                body(env | {name: item}, page)

        return write_each
    if kind == "if":
        test, yes, no = _value(rest[0], controls), _writer(rest[1], controls), _writer(rest[2], controls)
        return lambda env, page: (yes if test(env) else no)(env, page)
    if kind == "generation":
        body = _writer(rest[0], controls)

        def write_learned(env, page):
            start = page.length
            body(env, page)
            page.learned.append((start, page.length))

        return write_learned
    value = _value(tree, controls)
    return lambda env, page: page.add(_text(value(env)))


@lru_cache(maxsize=64)
def compile_template(source: str, controls: tuple[str, ...] = CONTROLS) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from values to the text and the spans (code points) of its generation parts."""
    write = _writer(fold(_Parser(source).block()[0], controls), controls)

    def render(values: dict) -> tuple[str, list[tuple[int, int]]]:
        page = _Page()
        write(values, page)
        return "".join(page.parts), page.learned

    return render


def _render(batches: Iterator[pa.RecordBatch], source: str, controls: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    render = compile_template(source, controls)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            out = [render({"turns": turns}) for turns in part.column(1).to_pylist()]
            learned = [[{"start": a, "end": b} for a, b in spans] for _, spans in out]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([t for t, _ in out], pa.string()), pa.array(learned, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["id", "formatted", "learned"])


def format_conversations(turns: DataFrame, template: str = TURNS, controls: tuple[str, ...] = CONTROLS, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: ``id_col``, ``formatted`` and ``learned``, the spans a model should learn to write.

    ``turns`` has ``id_col``, ``turn``, ``role`` and ``text``. A template sees them as ``turns``, in order of turn,
    null turns first and equal ones by role and text; repeated rows stay. A null role or text is empty, and rows
    with a null id form one conversation. Other columns are ignored. A conversation is one value in the end, so it
    has to fit in memory.
    """
    compile_template(template, controls)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    out = grouped.mapInArrow(partial(_render, source=template, controls=controls), f"id {type_of(turns, id_col)}, formatted string, learned array<struct<start:bigint,end:bigint>>")
    return out.withColumnRenamed("id", id_col)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation formatted with TURNS."""
    out, at = [], 0
    upto = lambda mark: re.compile(r"((?:\\.|(?!" + re.escape(mark) + r").)*)" + re.escape(mark), re.DOTALL)
    role, text = upto(": "), upto("</turn>")
    while at < len(formatted):
        head = role.match(formatted, at + len("### "))
        body = text.match(formatted, head.end())
        out.append((unescape(head[1]), unescape(body[1])))
        at = body.end() + 1
    return out


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, formatted, learned in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            turns = read_turns(formatted)
            loss = "".join(unescape(formatted[s["start"] : s["end"]]) for s in learned)
            rows.append((conv, len(turns), "".join(f"{r}\n{t}\n" for r, t in turns), loss, len(formatted)))
        names = ["id", "n_turns", "turns", "loss", "formatted_chars"]
        types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)


def formatting_report(turns: DataFrame) -> DataFrame:
    """Formats every conversation, reads it back, and digests its turns and the text under the loss mask."""
    formatted = format_conversations(turns).select("conv_id", "formatted", "learned")
    back = formatted.mapInArrow(_read_back, f"id {type_of(turns, 'conv_id')}, n_turns long, turns string, loss string, formatted_chars long")
    loss = [F.length("loss").cast("long").alias("loss_chars"), sha256_of("loss").alias("loss_sha256")]
    return back.select(F.col("id").alias("conv_id"), "n_turns", sha256_of("turns").alias("turns_sha256"), *loss, "formatted_chars")

