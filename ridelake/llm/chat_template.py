"""Conversations as training texts, rendered by a compiled template.

The template language has text, ``{{ values }}``, ``{% for %}``, ``{% if %}`` and
``{% generation %}`` blocks.  It is sandboxed: a template reads the fields of the
rendered conversation and applies the filters named here, nothing else.  A
template is parsed into a syntax tree, constant parts are folded, and the rest
becomes Python closures.  What stands in generation blocks is what a model
should learn to write; rendering reports its places.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks each turn by a headline with its role and by a closing tag.
TURNS = """{% for turn in turns %}### {{ turn.role | name }}:
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | content }}{% endgeneration %}{% else %}{{ turn.text | content }}{% endif %}</turn>
{% endfor %}"""
_TURN = re.compile(r"### ([^\\:]*(?:\\.[^\\:]*)*):\n([^\\<]*(?:\\.[^\\<]*)*)</turn>\n", re.DOTALL)
# The control strings begin with # and <; with these escaped, none can occur in a text.
FILTERS: dict[str, Callable[[str], str]] = {
    "content": lambda s: re.sub(r"([\\#<])", r"\\\1", s),
    "name": lambda s: re.sub(r"([\\#<:])", r"\\\1", s),
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
}


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class TemplateError(ValueError):
    """A template that doesn't follow the language."""


class Output:
    """Text under construction, and the places written inside generation blocks."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


# Syntax tree.  Values: ("const", v), ("field", names), ("not", a), ("and"|"or"|"=="|"!="|"+", a, b),
# ("filter", name, a).  Blocks: ("write", value), ("for", name, value, body), ("if", [(test, body), ...]),
# ("generation", body).
_PIECE = re.compile(r"\{%-?\s*(.*?)\s*-?%\}|\{\{\s*(.*?)\s*\}\}", re.DOTALL)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*)|(==|!=|[|+()]))")
_LEVELS = (("or",), ("and",), ("==", "!="), ("+",))


def _value(source: str) -> tuple:
    """Parses a value; ``or`` binds weakest, then ``and``, comparison, ``+`` and filters."""
    tokens, at = [], 0
    while at < len(source.rstrip()):
        if not (m := _TOKEN.match(source, at)):
            raise TemplateError(f"cannot read {source[at:]!r}")
        tokens.append(m)
        at = m.end()

    def peek() -> str | None:
        return tokens[0][0].strip() if tokens else None

    def level(n: int) -> tuple:
        if n == len(_LEVELS):
            return filtered()
        left = level(n + 1)
        while peek() in _LEVELS[n]:
            left = (tokens.pop(0)[0].strip(), left, level(n + 1))
        return left

    def filtered() -> tuple:
        value = single()
        while peek() == "|":
            tokens.pop(0)
            if (name := peek()) not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            tokens.pop(0)
            value = ("filter", name, value)
        return value

    def single() -> tuple:
        if not tokens:
            raise TemplateError(f"a value is missing in {source!r}")
        text, number, name, sign = tokens.pop(0).groups()
        if text is not None:
            return "const", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), text[1:-1])
        if number is not None:
            return "const", int(number)
        if name == "not":
            return "not", level(2)
        if name is not None:
            return "field", tuple(name.split("."))
        if sign == "(":
            inner = level(0)
            if peek() != ")":
                raise TemplateError(f"a bracket stays open in {source!r}")
            tokens.pop(0)
            return inner
        raise TemplateError(f"unexpected {sign!r} in {source!r}")

    out = level(0)
    if tokens:
        raise TemplateError(f"unexpected {peek()!r} in {source!r}")
    return out


def parse(source: str) -> list[tuple]:
    """The syntax tree of a template."""
    pieces, at = [], 0
    for m in _PIECE.finditer(source):
        pieces += [("text", source[at : m.start()]), ("tag", m[1]) if m[1] is not None else ("value", m[2])]
        at = m.end()
    pieces.append(("text", source[at:]))

    def body(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        out = []
        while pieces:
            kind, text = pieces.pop(0)
            word, _, rest = text.partition(" ") if kind == "tag" else ("", "", "")
            if kind == "text":
                out.append(("write", ("const", text)))
            elif kind == "value":
                out.append(("write", _value(text)))
            elif word in ends:
                return out, text
            elif word == "for" and (m := re.fullmatch(r"(\w+) in (.+)", rest, re.DOTALL)):
                out.append(("for", m[1], _value(m[2]), body(("endfor",))[0]))
            elif word == "if":
                cases, test = [], _value(rest)
                while True:
                    inside, end = body(("elif", "else", "endif"))
                    cases.append((test, inside))
                    if end == "endif":
                        break
                    test = ("const", True) if end == "else" else _value(end.removeprefix("elif "))
                out.append(("if", cases))
            elif word == "generation":
                out.append(("generation", body(("endgeneration",))[0]))
            else:
                raise TemplateError(f"unexpected tag {text!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return out, ""

    return body(())[0]


_APPLY = {"and": lambda a, b: a and b, "or": lambda a, b: a or b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: f"{a}{b}" if isinstance(a, str) or isinstance(b, str) else a + b}


def _folded(value: tuple) -> tuple:
    """``value`` with its constant parts computed."""
    kind, *args = value
    if kind in ("const", "field"):
        return value
    if kind == "filter":
        inner = _folded(args[1])
        return ("const", FILTERS[args[0]](str(inner[1]))) if inner[0] == "const" else (kind, args[0], inner)
    args = [_folded(a) for a in args]
    if all(a[0] == "const" for a in args):
        return "const", (not args[0][1]) if kind == "not" else _APPLY[kind](args[0][1], args[1][1])
    return kind, *args


def fold(tree: list[tuple]) -> list[tuple]:
    """The tree with constant values computed, decided branches taken and neighbouring texts joined."""
    out: list[tuple] = []
    for node in tree:
        kind, *args = node
        if kind == "write":
            value = _folded(args[0])
            if value[0] == "const" and out and out[-1][0] == "write" and out[-1][1][0] == "const":
                out[-1] = ("write", ("const", f"{out[-1][1][1]}{value[1]}"))
            elif value != ("const", ""):
                out.append(("write", value))
        elif kind == "for":
            out.append(("for", args[0], _folded(args[1]), fold(args[2])))
        elif kind == "generation":
            out.append(("generation", fold(args[0])))
        else:
            cases = []
            for test, inside in args[0]:
                test = _folded(test)
                if test[0] != "const" or test[1]:
                    cases.append((test, fold(inside)))
                if test[0] == "const" and test[1]:
                    break
            if cases and cases[0][0][0] == "const":
                out += cases[0][1]
            elif cases:
                out.append(("if", cases))
    return out


def _getter(value: tuple) -> Callable[[dict], object]:
    kind, *args = value
    if kind == "const":
        return lambda scope: args[0]
    if kind == "field":
        first, *rest = args[0]

        def read(scope: dict) -> object:
            found = scope.get(first)
            for name in rest:
                found = found.get(name) if isinstance(found, dict) else None
            return found

        return read
    if kind == "filter":
        change, inner = FILTERS[args[0]], _getter(args[1])
        return lambda scope: change(_text(inner(scope)))
    if kind == "not":
        inner = _getter(args[0])
        return lambda scope: not inner(scope)
    apply, left, right = _APPLY[kind], _getter(args[0]), _getter(args[1])
    return lambda scope: apply(left(scope), right(scope))


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _writer(tree: list[tuple]) -> Callable[[dict, Output], None]:
    steps = [_step(node) for node in tree]

    def run(scope: dict, out: Output) -> None:
        for step in steps:
            step(scope, out)

    return run


def _step(node: tuple) -> Callable[[dict, Output], None]:
    kind, *args = node
    if kind == "write":
        value = _getter(args[0])
        return lambda scope, out: out.write(_text(value(scope)))
    if kind == "for":
        name, items, inside = args[0], _getter(args[1]), _writer(args[2])

        def loop(scope: dict, out: Output) -> None:
            every = items(scope) or ()
            for i, item in enumerate(every):
                inside(scope | {name: item, "loop": {"index": i + 1, "first": i == 0, "last": i == len(every) - 1}}, out)

        return loop
    if kind == "if":
        cases = [(_getter(test), _writer(inside)) for test, inside in args[0]]

        def choose(scope: dict, out: Output) -> None:
            for test, inside in cases:
                if test(scope):
                    return inside(scope, out)

        return choose
    inside = _writer(args[0])

    def generation(scope: dict, out: Output) -> None:
        start = out.length
        inside(scope, out)
        out.spans.append((start, out.length))

    return generation


@lru_cache(maxsize=16)
def compiled(source: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function that renders a conversation's fields into its text and the spans to learn."""
    run = _writer(fold(parse(source)))

    def render(fields: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(fields, out)
        return "".join(out.parts), out.spans

    return render


def format_conversations(conversations: DataFrame, template: str = TURNS) -> DataFrame:
    """(conv_id, formatted, learn): one row per conversation, ``learn`` being the (start, end) places to learn.

    Turns come in order of ``turn``, equal ones by role and text, and repeated
    rows are repeated turns.  Null roles and texts count as empty.
    """
    compiled(template)  # a wrong template fails here rather than in a task
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
    flat = grouped.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compiled(template)
        for batch in batches:
            done = [render({"turns": [{"role": r, "text": t} for r, t in zip(roles, texts)]}) for roles, texts in zip(batch["roles"], batch["texts"])]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": [d[0] for d in done], "learn": [[{"start": a, "end": b} for a, b in d[1]] for d in done]})

    return flat.mapInPandas(rows, f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, formatted string, learn array<struct<start:long,end:long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a text rendered with :data:`TURNS`."""
    turns, at = [], 0
    while at < len(formatted):
        if not (m := _TURN.match(formatted, at)):
            raise ValueError(f"no turn begins at {at}")
        turns.append((unescaped(m[1]), unescaped(m[2])))
        at = m.end()
    return turns
