"""Chat templates compiled to Python closures, with marks on what the model is to learn.

The template language has text, ``{{ expression }}``, ``{% for x in xs %}``, ``{% if %}`` with
``{% else %}``, and ``{% generation %}`` around what the assistant generates.  Expressions are
strings, names, ``a.b``, ``==``, ``!=``, ``and``, ``or``, ``not``, ``~`` (joins texts) and filters
(``x | escape``).  A template reads only the values it is given: attributes are dictionary
entries, and there are no calls.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHAT_TEMPLATE = (
    "{% for turn in turns %}<|start|>{{ turn.role | escape }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>{% endfor %}"
)
_TURN = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    """Break every ``<|`` with a backslash, so that no text can hold a control string."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to expressions."""

    name: str
    arguments: tuple


@dataclass(frozen=True)
class Block:
    """``for``, ``if`` or ``generation`` with its subject and bodies."""

    kind: str
    subject: Any
    variable: str
    body: tuple
    otherwise: tuple = ()


_OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "and": lambda a, b: a and b, "or": lambda a, b: a or b,
    "not": lambda a: not a, "~": lambda a, b: _shown(a) + _shown(b),
}
_TOKEN = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*)|(==|!=|[~|()]))""")


def _shown(value: Any) -> str:
    return "" if value is None else str(value)


class _Expression:
    """Precedence from loose to tight: or, and, not, comparison, ~, filters."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise ValueError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append(m.group(0).strip())
            at = m.end()

    def _take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def parse(self) -> Any:
        tree = self._infix(0)
        if self.tokens:
            raise ValueError(f"unexpected {self.tokens[0]!r} in expression")
        return tree

    def _infix(self, level: int) -> Any:
        levels = (("or",), ("and",), ("==", "!="), ("~",))
        if level == len(levels):
            return self._filtered()
        if level == 2 and self._take("not"):
            return Apply("not", (self._infix(2),))
        left = self._infix(level + 1)
        while operator := self._take(*levels[level]):
            left = Apply(operator, (left, self._infix(level + 1)))
        return left

    def _filtered(self) -> Any:
        if not self.tokens:
            raise ValueError("expression ends too early")
        token = self.tokens.pop(0)
        if token == "(":
            tree = self._infix(0)
            if not self._take(")"):
                raise ValueError("missing )")
        elif token[0] in "'\"":
            tree = Constant(token[1:-1])
        elif token[0].isalpha() or token[0] == "_":
            tree = Constant({"true": True, "false": False}[token]) if token in ("true", "false") else Name(tuple(token.split(".")))
        else:
            raise ValueError(f"unexpected {token!r} in expression")
        while self._take("|"):
            name = self.tokens.pop(0) if self.tokens else ""
            if name not in FILTERS:
                raise ValueError(f"unknown filter {name!r}")
            tree = Apply(name, (tree,))
        return tree


def parse(template: str) -> tuple:
    """The syntax tree of a template: a tuple of expressions and blocks; text is a ``Constant``."""
    parts = [p for p in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S) if p]

    def body(*ends: str) -> tuple[tuple, str]:
        nodes = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(_Expression(part[2:-2]).parse())
            elif not part.startswith("{%"):
                nodes.append(Constant(part))
            else:
                tag = part[2:-2].strip()
                word, _, rest = tag.partition(" ")
                if word in ends:
                    return tuple(nodes), word
                nodes.append(block(word, rest))
        if ends:
            raise ValueError(f"missing {ends[-1]}")
        return tuple(nodes), ""

    def block(word: str, rest: str) -> Block:
        if word == "for" and (m := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
            return Block("for", _Expression(m[2]).parse(), m[1], body("endfor")[0])
        if word == "if":
            test = _Expression(rest).parse()
            inner, end = body("else", "endif")
            return Block("if", test, "", inner, body("endif")[0] if end == "else" else ())
        if word == "generation" and not rest.strip():
            return Block("generation", None, "", body("endgeneration")[0])
        raise ValueError(f"unknown tag {word!r}")

    return body()[0]


def fold(node: Any) -> Any:
    """Work out whatever does not depend on the conversation; join neighbouring texts."""
    if isinstance(node, tuple):
        out: list = []
        for n in map(fold, node):
            for x in n if isinstance(n, tuple) else (n,):
                if isinstance(x, Constant) and out and isinstance(out[-1], Constant):
                    out[-1] = Constant(_shown(out[-1].value) + _shown(x.value))
                else:
                    out.append(x)
        return tuple(out)
    if isinstance(node, Apply):
        arguments = tuple(map(fold, node.arguments))
        if all(isinstance(a, Constant) for a in arguments):
            return Constant(_function(node.name)(*[a.value for a in arguments]))
        return Apply(node.name, arguments)
    if isinstance(node, Block):
        node = replace(node, subject=fold(node.subject), body=fold(node.body), otherwise=fold(node.otherwise))
        if node.kind == "if" and isinstance(node.subject, Constant):
            return node.body if node.subject.value else node.otherwise
    return node


def _function(name: str) -> Callable:
    return _OPERATORS[name] if name in _OPERATORS else lambda x: FILTERS[name](_shown(x))


@dataclass
class Rendered:
    """Text under construction and the spans of it that the model is to learn."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)


def _value(node: Any) -> Callable[[dict], Any]:
    if isinstance(node, Constant):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        first, *rest = node.path

        def look_up(scope: dict) -> Any:
            value = scope.get(first)
            for name in rest:
                value = value.get(name) if isinstance(value, dict) else None
            return value

        return look_up
    function, arguments = _function(node.name), [_value(a) for a in node.arguments]
    return lambda scope: function(*[a(scope) for a in arguments])


def _writer(node: Any) -> Callable[[dict, Rendered], None]:
    if isinstance(node, tuple):
        writers = [_writer(n) for n in node]

        def write_all(scope: dict, out: Rendered) -> None:
            for write in writers:
                write(scope, out)

        return write_all
    if not isinstance(node, Block):
        value = _value(node)
        return lambda scope, out: out.write(_shown(value(scope)))
    body = _writer(node.body)
    if node.kind == "generation":

        def write_marked(scope: dict, out: Rendered) -> None:
            start = out.length
            body(scope, out)
            out.generated.append((start, out.length))

        return write_marked
    subject = _value(node.subject)
    if node.kind == "if":
        otherwise = _writer(node.otherwise)
        return lambda scope, out: (body if subject(scope) else otherwise)(scope, out)

    def write_each(scope: dict, out: Rendered) -> None:
        for item in subject(scope) or ():
            body({**scope, node.variable: item}, out)

    return write_each


def compile_template(template: str) -> Callable[[dict], Rendered]:
    """A function that renders a template for given values."""
    write = _writer(fold(parse(template)))

    def render(values: dict) -> Rendered:
        out = Rendered()
        write(values, out)
        return out

    return render


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """One row per ``conv_id``: ``n_turns``, ``formatted`` and ``generated`` (code-point spans).

    Rows are ordered by ``turn``, nulls first, then by role and text; repeated rows are repeated
    turns.  A null role or text is an empty one.  Other columns are not read.
    """
    parse(template)

    @F.pandas_udf("formatted string, generated array<struct<start:int,end:int>>")
    def render_all(conversations: pd.Series) -> pd.DataFrame:
        render = compile_template(template)
        done = [render({"turns": list(turns)}) for turns in conversations]
        return pd.DataFrame({
            "formatted": [d.text for d in done],
            "generated": [[{"start": a, "end": b} for a, b in d.generated] for d in done],
        })

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), render_all("turns").alias("r"))
        .select("conv_id", "n_turns", "r.formatted", "r.generated")
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a text made with ``CHAT_TEMPLATE``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]
