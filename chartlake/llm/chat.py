"""Formats conversations with a small, sandboxed template language.

A template is text with `{{ value }}` and the tags `{% for x in list %}`, `{% if value %}`,
`{% elif value %}`, `{% else %}`, `{% generation %}` and their `end` forms. Values are quoted
strings, numbers, names, fields (`turn.role`), `==`, `!=`, `+`, `not`, `and`, `or` and the
filters `escape`, `trim`, `upper`. Nothing else can be reached: there are no calls and no
attributes of Python objects.

A template is parsed to a tree, what is constant is folded, and the rest becomes closures. What
stands in `generation` is marked, as spans of characters, as the text that a model learns to write.

`escape` breaks up control strings inside texts with a backslash and doubles the backslashes that
were there, so the formatted text can be read back exactly. Null roles and texts count as empty,
repeated turns stay, and turns of equal number go by role and text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What may not appear inside a text: this format's marks and those of common chat formats.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>")

#: Every turn with its role; the texts of the assistant are what is learnt.
TEMPLATE = (
    "{% for turn in turns %}<|turn|>{{ turn.role | escape }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>{% endfor %}"
)

_starts = re.compile("(?=" + "|".join(map(re.escape, CONTROLS)) + ")(.)", re.DOTALL)
_read = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_token = re.compile(r"\s*('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|\d+|\w+|==|!=|[+|.()])")


def escape(text: str) -> str:
    """The text without any control string, reversibly."""
    return _starts.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper}


class TemplateError(ValueError):
    """The template cannot be parsed, or names something it may not use."""


class _Expression:
    """Parses one expression to ('constant', value), ('name', name) or (operation, operands...)."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            if not (found := _token.match(source, at)):
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found[1])
            at = found.end()
        self.tree = self._or()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r} in {source!r}")

    def _take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def _chain(self, below: Callable[[], tuple], *signs: str) -> tuple:
        tree = below()
        while sign := self._take(*signs):
            tree = fold((sign, tree, below()))
        return tree

    def _or(self) -> tuple:
        return self._chain(lambda: self._chain(self._not, "and"), "or")

    def _not(self) -> tuple:
        return fold(("not", self._not())) if self._take("not") else self._chain(lambda: self._chain(self._value, "+"), "==", "!=")

    def _value(self) -> tuple:
        token = self.tokens.pop(0) if self.tokens else ""
        if token == "(":
            tree = self._or()
            if not self._take(")"):
                raise TemplateError("missing )")
        elif token[:1] in ("'", '"'):
            tree = ("constant", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), token[1:-1]))
        elif token.isdigit():
            tree = ("constant", int(token))
        elif token.isidentifier():
            tree = ("name", token)
        else:
            raise TemplateError(f"unexpected {token!r}")
        while sign := self._take(".", "|"):
            name = self.tokens.pop(0) if self.tokens else ""
            if sign == "|" and name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            tree = fold(("field" if sign == "." else "filter", tree, ("constant", name)))
        return tree


_OPERATIONS: dict[str, Callable] = {
    "not": lambda a: not a, "and": lambda a, b: a and b, "or": lambda a, b: a or b, "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b, "+": lambda a, b: a + b, "filter": lambda a, name: FILTERS[name](str(a)),
    "field": lambda a, name: a.get(name) if isinstance(a, dict) else None,
}


def fold(tree: tuple) -> tuple:
    """The value itself where all operands are constant."""
    if tree[0] in _OPERATIONS and all(operand[0] == "constant" for operand in tree[1:]):
        return ("constant", _OPERATIONS[tree[0]](*(operand[1] for operand in tree[1:])))
    return tree


def _evaluate(tree: tuple) -> Callable[[dict], object]:
    """A closure that computes an expression from the names in scope."""
    if tree[0] == "constant":
        return lambda scope, value=tree[1]: value
    if tree[0] == "name":
        return lambda scope, name=tree[1]: scope.get(name)
    operation, operands = _OPERATIONS[tree[0]], [_evaluate(t) for t in tree[1:]]
    if len(operands) == 1:
        return lambda scope, a=operands[0]: operation(a(scope))
    return lambda scope, a=operands[0], b=operands[1]: operation(a(scope), b(scope))


def parse(template: str) -> list[tuple]:
    """The template as a tree of text, value, for, if and generation nodes, with constants folded."""
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.DOTALL)

    def body(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []

        def text(value: str) -> None:
            if nodes and nodes[-1][0] == "text":
                value = nodes.pop()[1] + value
            if value:
                nodes.append(("text", value))

        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                tree = _Expression(part[2:-2]).tree
                text(str(tree[1])) if tree[0] == "constant" else nodes.append(("value", tree))
            elif not part.startswith("{%"):
                text(part)
            else:
                tag = part[2:-2].strip()
                word = tag.split(None, 1)[0] if tag else ""
                if word in ends:
                    return nodes, tag
                if word == "for":
                    if not (m := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", tag, re.DOTALL)):
                        raise TemplateError(f"cannot read {tag!r}")
                    nodes.append(("for", m[1], _Expression(m[2]).tree, body("endfor")[0]))
                elif word == "generation":
                    nodes.append(("generation", body("endgeneration")[0]))
                elif word == "if":
                    branches, ended = [], tag
                    while not ended.startswith("end"):
                        test = ("constant", True) if ended == "else" else _Expression(ended.split(None, 1)[1]).tree
                        own, ended = body("elif", "else", "endif")
                        branches.append((test, own))
                    branches = [(t, b) for t, b in branches if t[0] != "constant" or t[1]]
                    if branches and branches[0][0][0] == "constant":
                        for node in branches[0][1]:
                            text(node[1]) if node[0] == "text" else nodes.append(node)
                    elif branches:
                        nodes.append(("if", branches))
                else:
                    raise TemplateError(f"unexpected tag {tag!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    return body()[0]


def compile_template(template: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's names that returns the text and the spans under `generation`."""

    class Output:
        def __init__(self):
            self.parts, self.size, self.spans = [], 0, []

        def add(self, value: object) -> None:
            value = "" if value is None else str(value)
            self.parts.append(value)
            self.size += len(value)

    def block(nodes: list[tuple]) -> Callable[[dict, Output], None]:
        steps = [one(node) for node in nodes]

        def run(scope: dict, out: Output) -> None:
            for step in steps:
                step(scope, out)

        return run

    def one(node: tuple) -> Callable[[dict, Output], None]:
        kind = node[0]
        if kind == "text":
            return lambda scope, out: out.add(node[1])
        if kind == "value":
            value = _evaluate(node[1])
            return lambda scope, out: out.add(value(scope))
        if kind == "for":
            name, items, inner = node[1], _evaluate(node[2]), block(node[3])

            def loop(scope: dict, out: Output) -> None:
                for item in items(scope) or ():
                    inner({**scope, name: item}, out)

            return loop
        if kind == "generation":
            marked = block(node[1])

            def mark(scope: dict, out: Output) -> None:
                start = out.size
                marked(scope, out)
                out.spans.append((start, out.size))

            return mark
        branches = [(_evaluate(test), block(own)) for test, own in node[1]]

        def choose(scope: dict, out: Output) -> None:
            for test, own in branches:
                if test(scope):
                    return own(scope, out)

        return choose

    run = block(parse(template))

    def render(**names: object) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(names, out)
        return "".join(out.parts), out.spans

    return render


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conv_id: formatted, the text, and learnt, the spans of characters under `generation`.

    The columns conv_id, turn, role and text are read. A conversation becomes one text and so is
    put together in one place.
    """
    compile_template(template)  # an error in the template shows here, not in a task

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        render = compile_template(template)
        for batch in batches:
            done = [render(turns=own) for own in batch.to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in s] for _, s in done]
            yield pa.StructArray.from_arrays(
                [pa.array([t for t, _ in done], pa.string()), pa.array(spans, _SPANS)], names=["formatted", "learnt"]
            )

    made = F.arrow_udf(run, "struct<formatted:string,learnt:array<struct<start:int,end:int>>>").asNondeterministic()
    said = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return grouped.select("conv_id", made("turns").alias("made")).select("conv_id", "made.*")


def read_conversation(formatted: Column, learnt: Column) -> Column:
    """struct<turns: array<struct<role, text>>, learnt: string> read back from texts made with TEMPLATE."""
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            turns, learnt = [], []
            for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
                turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in _read.findall(text)])
                learnt.append("".join(unescape(text[s["start"] : s["end"]]) for s in own))
            yield pa.StructArray.from_arrays([pa.array(turns, kind), pa.array(learnt, pa.string())], names=["turns", "learnt"])

    made = F.arrow_udf(run, "struct<turns:array<struct<role:string,text:string>>,learnt:string>").asNondeterministic()
    return made(formatted, learnt)
