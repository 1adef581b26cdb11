"""A small sandboxed language for chat templates, compiled to Python closures.

    {{ expression }}                                 text to emit
    {% if a %} {% elif b %} {% else %} {% endif %}
    {% for item in items %} {% endfor %}             with loop.index, index0, first, last and length
    {% set name = expression %}                      scoped to the rest of the enclosing block
    {% generation %} {% endgeneration %}             text that the model is trained to produce
    {# comment #}

A minus sign just inside a delimiter strips the whitespace outside it. Expressions support strings, integers, lists,
``true``, ``false``, ``none``, ``a.field``, ``a[key]``, ``a | filter(arguments)``, ``a if b else c``, ``not`` and
the ``OPERATORS``. A template can access only the plain values passed to it: there is no Python attribute access and
there are no function calls. Execution time and memory are not limited.

``messages`` must appear exactly once, in a top-level loop. No state carries over between turns, so any slice of a
conversation can be rendered independently.
"""

from __future__ import annotations

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import Any


class TemplateError(ValueError):
    """Raised when a template cannot be compiled."""


def _to_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    is_indexable = isinstance(container, (list, str)) and isinstance(key, int)
    return (
        container[key]
        if is_indexable and -len(container) <= key < len(container)
        else None
    )


# Ordered from lowest to highest precedence. ``or``, ``and`` and ``not`` have lower precedence than all of these.
OPERATORS: tuple[dict[str, Callable], ...] = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda value, container: value in container,
    },
    {
        "~": lambda left, right: _to_text(left) + _to_text(right),
        "+": operator.add,
        "-": operator.sub,
    },
    {"%": lambda left, right: operator.index(left) % right},
)
FILTERS: dict[str, Callable] = {
    "default": lambda value, fallback: fallback if value is None else value,
    "length": len,
    "lower": lambda value: _to_text(value).lower(),
    "replace": lambda value, old, new: _to_text(value).replace(old, new),
    "trim": lambda value: _to_text(value).strip(),
    "upper": lambda value: _to_text(value).upper(),
}

_STRING_PATTERN = r""" "(?:[^"\\]|\\.)*" | '(?:[^'\\]|\\.)*' """
_TAG_PATTERN = re.compile(
    rf"""\{{\#.*?\#\}} | \{{[{{%] (?:{_STRING_PATTERN} | [^"'])*? [%}}]\}}""",
    re.DOTALL | re.VERBOSE,
)
_TOKEN_PATTERN = re.compile(
    rf"{_STRING_PATTERN} | \w+ | [=!<>]= | \S", re.DOTALL | re.VERBOSE
)


@dataclass(frozen=True)
class Node:
    """A node of the abstract syntax tree.

    ========== =================== ==========================================
    kind       value               children
    ========== =================== ==========================================
    constant   literal value
    name       variable name
    call       function            arguments
    choice                         condition, then branch, else branch
    shortcut   short-circuit value left operand, right operand
    emit                           expression
    block                          statements
    set        variable name       expression, rest of the enclosing block
    for        variable name       items, body
    generation                     body
    ========== =================== ==========================================
    """

    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()


def _constant_node(value: Any) -> Node:
    return Node("constant", value)


def _emit_node(text: str) -> Node:
    return Node("emit", children=(_constant_node(text),))


class _TagParser:
    """Tokenizer and recursive descent expression parser for a single tag."""

    def __init__(self, source: str, filters: Mapping[str, Callable]) -> None:
        self.source, self.filters = source, filters
        self.tokens = deque(
            _TOKEN_PATTERN.findall(source[2:-2].removeprefix("-").removesuffix("-"))
        )
        if source[1] + source[-2] not in ("{}", "%%"):
            raise TemplateError(f"brackets do not match in {source}")
        self.keyword = "emit" if source[1] == "{" else self.name()

    def takes(self, *tokens: str) -> str | None:
        return (
            self.tokens.popleft() if self.tokens and self.tokens[0] in tokens else None
        )

    def expect(self, token: str) -> None:
        if not self.takes(token):
            raise TemplateError(f"expected {token!r} in {self.source}")

    def name(self) -> str:
        if not self.tokens or not self.tokens[0].isidentifier():
            raise TemplateError(f"expected a name or value in {self.source}")
        return self.tokens.popleft()

    def end(self) -> None:
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r} in {self.source}")

    def last_expression(self) -> Node:
        node = self._expression()
        self.end()
        return node

    def _expression(self) -> Node:
        node = self._either()
        if not self.takes("if"):
            return node
        condition = self._either()
        return Node(
            "choice",
            children=(
                condition,
                node,
                self._expression() if self.takes("else") else _constant_node(None),
            ),
        )

    def _either(self) -> Node:
        node = self._both()
        return (
            Node("shortcut", True, (node, self._either())) if self.takes("or") else node
        )

    def _both(self) -> Node:
        node = self._negation()
        return (
            Node("shortcut", False, (node, self._both())) if self.takes("and") else node
        )

    def _negation(self) -> Node:
        return (
            Node("call", operator.not_, (self._negation(),))
            if self.takes("not")
            else self._binary(0)
        )

    def _binary(self, precedence: int) -> Node:
        if precedence == len(OPERATORS):
            return self._postfix()
        node = self._binary(precedence + 1)
        while symbol := self.takes(*OPERATORS[precedence]):
            node = Node(
                "call",
                OPERATORS[precedence][symbol],
                (node, self._binary(precedence + 1)),
            )
        return node

    def _postfix(self) -> Node:
        node = self._atom()
        while symbol := self.takes(".", "[", "|"):
            if symbol == ".":
                node = Node("call", _get_item, (node, _constant_node(self.name())))
            elif symbol == "[":
                node = Node("call", _get_item, (node, self._closed_by("]")))
            elif (name := self.name()) in self.filters:
                node = Node(
                    "call",
                    self.filters[name],
                    (node, *(self._listed(")") if self.takes("(") else ())),
                )
            else:
                raise TemplateError(f"unknown filter {name!r}")
        return node

    def _atom(self) -> Node:
        if self.takes("("):
            return self._closed_by(")")
        if self.takes("["):
            return Node("call", lambda *items: list(items), self._listed("]"))
        if self.takes("-"):
            return Node("call", operator.neg, (self._postfix(),))
        if self.tokens and self.tokens[0].isdecimal():
            return _constant_node(int(self.tokens.popleft()))
        if self.tokens and self.tokens[0][0] in "\"'":
            return _constant_node(
                ast.literal_eval(self.tokens.popleft().replace("\n", r"\n"))
            )
        return Node("name", self.name())

    def _closed_by(self, bracket: str) -> Node:
        node = self._expression()
        self.expect(bracket)
        return node

    def _listed(self, bracket: str) -> tuple[Node, ...]:
        items = []
        while not self.takes(bracket):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)


def parse(source: str, filters: Mapping[str, Callable] = FILTERS) -> Node:
    """Parse a template into a syntax tree."""
    tags = _TAG_PATTERN.findall(source)
    segments = deque()
    for prev_tag, text, tag in zip(
        ["", *tags], _TAG_PATTERN.split(source), [*tags, ""]
    ):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a bracket is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        segments.append(text.rstrip() if tag[2:3] == "-" else text)
        if tag and not tag.startswith("{#"):
            segments.append(_TagParser(tag, filters))
    return _parse_block(segments)


def _parse_block(segments: deque[str | _TagParser], *end_tags: str) -> Node:
    """Parse statements up to the next tag in ``end_tags``, leaving that tag for the caller to consume."""
    statements = []
    while segments and (
        isinstance(segments[0], str) or segments[0].keyword not in end_tags
    ):
        segment = segments.popleft()
        statements.append(
            _emit_node(segment)
            if isinstance(segment, str)
            else _parse_statement(segment, segments, end_tags)
        )
    if end_tags and not segments:
        raise TemplateError(f"{end_tags[-1]!r} is missing")
    return Node("block", children=tuple(statements))


def _parse_closed_block(segments: deque[str | _TagParser], end_tag: str) -> Node:
    body = _parse_block(segments, end_tag)
    segments.popleft().end()
    return body


def _parse_statement(
    tag: _TagParser, segments: deque[str | _TagParser], end_tags: Sequence[str]
) -> Node:
    match tag.keyword:
        case "emit":
            return Node("emit", children=(tag.last_expression(),))
        case "if":
            return _parse_branches(tag, segments)
        case "set":
            name = tag.name()
            tag.expect("=")
            return Node(
                "set", name, (tag.last_expression(), _parse_block(segments, *end_tags))
            )
        case "for":
            name = tag.name()
            tag.expect("in")
            return Node(
                "for",
                name,
                (tag.last_expression(), _parse_closed_block(segments, "endfor")),
            )
        case "generation":
            tag.end()
            return Node(
                "generation", children=(_parse_closed_block(segments, "endgeneration"),)
            )
    raise TemplateError(f"unexpected {tag.source}")


def _parse_branches(tag: _TagParser, segments: deque[str | _TagParser]) -> Node:
    if tag.keyword in ("if", "elif"):
        condition = tag.last_expression()
        body = _parse_block(segments, "elif", "else", "endif")
        return Node(
            "choice",
            children=(condition, body, _parse_branches(segments.popleft(), segments)),
        )
    tag.end()
    return (
        _parse_closed_block(segments, "endif")
        if tag.keyword == "else"
        else Node("block")
    )


def fold_constants(node: Node, constants: Mapping[str, Any]) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal text."""
    if node.kind == "name":
        return (
            _constant_node(constants[node.value]) if node.value in constants else node
        )
    if node.kind in ("choice", "shortcut"):
        condition = fold_constants(node.children[0], constants)
        branches = node.children[1:]
        if condition.kind != "constant":
            return Node(
                node.kind,
                node.value,
                (condition, *(fold_constants(child, constants) for child in branches)),
            )
        if node.kind == "choice":
            return fold_constants(branches[0 if condition.value else 1], constants)
        return (
            condition
            if bool(condition.value) == node.value
            else fold_constants(branches[0], constants)
        )
    if node.kind in ("set", "for"):
        value = fold_constants(node.children[0], constants)
        body = node.children[1]
        if node.kind == "set" and value.kind == "constant":
            return fold_constants(body, {**constants, node.value: value.value})
        unshadowed = {
            name: constant
            for name, constant in constants.items()
            if name not in (node.value, "loop")
        }
        return Node(node.kind, node.value, (value, fold_constants(body, unshadowed)))
    children = tuple(fold_constants(child, constants) for child in node.children)
    if node.kind == "call" and all(child.kind == "constant" for child in children):
        try:
            return _constant_node(node.value(*[child.value for child in children]))
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(str(error)) from error
    return (
        _merge_adjacent_text(children)
        if node.kind == "block"
        else Node(node.kind, node.value, children)
    )


def _merge_adjacent_text(statements: Sequence[Node]) -> Node:
    def is_literal_text(node: Node) -> bool:
        return node.kind == "emit" and node.children[0].kind == "constant"

    flattened = [
        node
        for outer in statements
        for node in (outer.children if outer.kind == "block" else (outer,))
    ]
    merged = []
    for is_literal, nodes in groupby(flattened, is_literal_text):
        if not is_literal:
            merged.extend(nodes)
        elif text := "".join(_to_text(node.children[0].value) for node in nodes):
            merged.append(_emit_node(text))
    return Node("block", children=tuple(merged))


@dataclass
class Rendering:
    """A conversation slice and its rendered output, with ``generated`` spans as code point offsets.

    Text emitted before the first turn or after the last turn belongs to the slice containing that turn.
    """

    messages: Sequence[dict]
    first: int
    total: int
    is_muted: bool
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        """The full rendered text."""
        return "".join(self.pieces)

    def emit(self, text: str) -> None:
        """Append text to the output unless muted."""
        if not self.is_muted:
            self.pieces.append(text)
            self.length += len(text)


Closure = Callable[[dict, Rendering], Any]


def _is_turn_loop(node: Node) -> bool:
    return node.kind == "for" and node.children[0] == Node("name", "messages")


def _count_turn_loops(node: Node) -> int:
    """Count the top-level loops over ``messages``."""
    return (
        sum(map(_count_turn_loops, node.children))
        if node.kind in ("block", "set")
        else int(_is_turn_loop(node))
    )


def _compile_node(
    node: Node, bound_names: frozenset[str], is_top: bool = False
) -> Closure:
    """Compile a node into a closure, with ``bound_names`` in scope."""
    if node.kind == "for":
        body = _compile_node(node.children[1], bound_names | {node.value, "loop"})
        items = (
            None
            if is_top and _is_turn_loop(node)
            else _compile_node(node.children[0], bound_names)
        )
        return _compile_loop(node.value, items, body)
    if node.kind == "set":
        value, rest = _compile_node(node.children[0], bound_names), _compile_node(
            node.children[1], bound_names | {node.value}, is_top
        )
        return lambda scope, out: rest({**scope, node.value: value(scope, out)}, out)
    value, children = node.value, [
        _compile_node(child, bound_names, is_top and node.kind == "block")
        for child in node.children
    ]
    match node.kind, children:
        case "constant", _:
            return lambda scope, out: value
        case "name", _ if value in bound_names:
            return lambda scope, out: scope[value]
        case "call", _:
            return lambda scope, out: value(*[child(scope, out) for child in children])
        case "choice", [condition, then_branch, else_branch]:
            return lambda scope, out: (
                then_branch if condition(scope, out) else else_branch
            )(scope, out)
        case "shortcut", [left, right]:
            return lambda scope, out: (
                result
                if bool(result := left(scope, out)) == value
                else right(scope, out)
            )
        case "emit", [expression]:
            return lambda scope, out: out.emit(_to_text(expression(scope, out)))
        case "block", _:
            return lambda scope, out: [child(scope, out) for child in children]
        case "generation", [body]:
            return _track_generated_span(body)
    raise TemplateError(f"{value!r} is not defined here")


def _compile_loop(loop_var: str, items: Closure | None, body: Closure) -> Closure:
    """Compile a loop over ``items``, or over the current slice of messages if ``items`` is None."""

    def run_loop(
        scope: dict, out: Rendering, values: Sequence, start_index: int, total: int
    ) -> None:
        for i, value in enumerate(values, start_index):
            loop = {
                "index": i + 1,
                "index0": i,
                "first": i == 0,
                "last": i == total - 1,
                "length": total,
            }
            body({**scope, loop_var: value, "loop": loop}, out)

    def loop_over_items(scope: dict, out: Rendering) -> None:
        values = items(scope, out) or ()
        run_loop(scope, out, values, 0, len(values))

    def loop_over_messages(scope: dict, out: Rendering) -> None:
        out.is_muted = False
        run_loop(scope, out, out.messages, out.first, out.total)
        out.is_muted = out.first + len(out.messages) < out.total

    return loop_over_items if items else loop_over_messages


def _track_generated_span(body: Closure) -> Closure:
    def record_span(scope: dict, out: Rendering) -> None:
        start = out.length
        num_prior_spans = len(out.generated)
        body(scope, out)
        out.generated[num_prior_spans:] = (
            [(start, out.length)] if out.length > start else []
        )

    return record_span


@dataclass(frozen=True)
class Template:
    """A compiled template and its constant-folded syntax tree."""

    tree: Node
    closure: Closure

    @classmethod
    def compile(
        cls,
        source: str,
        constants: Mapping[str, Any] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ) -> Template:
        """Compile ``source``, binding free variables to ``constants`` and adding ``filters`` to the built-in ones."""
        bindings = {**(constants or {}), "true": True, "false": False, "none": None}
        try:
            tree = fold_constants(
                parse(source, {**FILTERS, **(filters or {})}), bindings
            )
        except (SyntaxError, RecursionError) as error:
            raise TemplateError(
                f"a string is malformed, or the nesting is too deep: {error}"
            ) from error
        if _count_turn_loops(tree) != 1:
            raise TemplateError(
                "a template has exactly one loop over messages, at its top level"
            )
        return cls(tree, _compile_node(tree, frozenset(), is_top=True))

    def render(
        self,
        messages: Sequence[dict],
        first_turn: int = 0,
        total_turns: int | None = None,
    ) -> Rendering:
        """Render a full conversation, or a slice starting at ``first_turn`` out of ``total_turns``."""
        out = Rendering(
            messages,
            first_turn,
            len(messages) if total_turns is None else total_turns,
            is_muted=first_turn > 0,
        )
        self.closure({}, out)
        return out
