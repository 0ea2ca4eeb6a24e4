"""A sandboxed language for chat templates, compiled to Python closures.

    {{ expression }}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% for name in messages %} ... {% endfor %}
    {% set name = expression %}
    {% generation %} text included in the training loss {% endgeneration %}
    {# a comment #}

A dash inside a delimiter, as in `{%-` or `-}}`, strips the adjacent whitespace. Expressions are the subset of Python
that `_convert_expression` accepts: they can only read the provided values and call the provided functions, as `f(x)`,
`x.f()` or `x | f`. A template has exactly one loop, at the top level, which exposes `name.role`, `name.text` (or
`name["content"]`), `loop.index`, `loop.index0`, `loop.length`, `loop.first` and `loop.last`. Variables set in the loop
are scoped to one turn. As a result, a template always terminates, and any range of turns can be rendered independently.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from itertools import groupby
from typing import Any, NamedTuple

STRING_PATTERN = r"""(?:"(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*')"""

# The text between two delimiters. String literals are matched whole, so they may contain delimiters.
TAG_BODY_PATTERN = rf"""((?:{STRING_PATTERN}|[^"'])*?)"""
TAG_PATTERN = re.compile(
    "|".join(
        [
            r"(?:\s*\{\{-|\{\{)" + TAG_BODY_PATTERN + r"(?:-\}\}\s*|\}\})",
            r"(?:\s*\{%-|\{%)" + TAG_BODY_PATTERN + r"(?:-%\}\s*|%\})",
            r"(?:\s*\{#-|\{#)(?s:.*?)(?:-#\}\s*|#\})",
        ]
    )
)
NON_PYTHON_SYNTAX_PATTERN = re.compile(
    rf"(?P<string>{STRING_PATTERN})|\|\s*(?P<filter>\w+)(?P<arguments>\s*\()?|\r?\n"
)

# Variables are inlined, so assignments that each use the previous one twice grow exponentially and could exhaust memory.
MAX_NAMED_NODES = 1000

LITERALS = {"true": True, "false": False, "none": None}
FUNCTIONS = {
    "upper": str.upper,
    "lower": str.lower,
    "title": str.title,
    "capitalize": str.capitalize,
    "trim": str.strip,
    "strip": str.strip,
    "startswith": str.startswith,
    "endswith": str.endswith,
    "length": len,
}
OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.Mod: lambda number, modulus: operator.index(number) % modulus,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or tries to escape the sandbox."""


class Turn(NamedTuple):
    role: str
    text: str
    index: int
    length: int
    first: bool
    last: bool


class Node(NamedTuple):
    """A syntax tree node for an expression or a statement.

    Expression kinds: constant, field, unset, call, choice, and, or.
    Statement kinds: emit, sequence, generation, loop, choice.
    """

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


# Rendered text as (text, is_generated) pairs.
Fragments = list[tuple[str, bool]]

# Sentinel for the conversation's messages. It can be looped over and aliased, but not used as a value.
MESSAGES = object()


def _build_defined_test(meaning: Any) -> Node:
    """Build the `is defined` test for a variable from its binding in the scope."""
    match meaning:
        case Node("choice", _, [test, *branches]):
            return Node("choice", children=(test, *map(_build_defined_test, branches)))
        case None | Node("unset"):
            return Node("constant", False)
    return Node("constant", True)


def _convert_expression(tree: ast.expr, scope: Mapping[str, Any]) -> Node:
    def build_node(kind: str, *children: ast.expr, value: Any = None) -> Node:
        return Node(
            kind, value, tuple(_convert_expression(child, scope) for child in children)
        )

    def build_call(function: Callable, *arguments: ast.expr) -> Node:
        return build_node("call", *arguments, value=function)

    match tree:
        case ast.Constant(str() | int() as value):
            return Node("constant", value)
        case ast.Name() | ast.Attribute() if isinstance(
            scope.get(ast.unparse(tree)), Node
        ):
            return scope[ast.unparse(tree)]
        case ast.Subscript(ast.Name() as receiver, ast.Constant(str() as field)):
            return _convert_expression(ast.Attribute(receiver, field), scope)
        case ast.Compare(
            ast.Name(name), [ast.Is() | ast.IsNot() as op], [ast.Name("defined")]
        ):
            return Node(
                "call",
                bool if isinstance(op, ast.Is) else operator.not_,
                (_build_defined_test(scope.get(name)),),
            )
        case ast.Call(ast.Name(name), arguments, []) if callable(scope.get(name)):
            return build_call(scope[name], *arguments)
        case ast.Call(ast.Attribute(receiver, name), arguments, []) if callable(
            scope.get(name)
        ):
            return build_call(scope[name], receiver, *arguments)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in OPERATORS
        ):
            return build_call(OPERATORS[type(op)], left, right)
        case ast.UnaryOp(op, operand) if type(op) in OPERATORS:
            return build_call(OPERATORS[type(op)], operand)
        case ast.Tuple(items) | ast.List(items):
            return build_call(lambda *values: values, *items)
        case ast.IfExp(test, then_branch, else_branch):
            return build_node("choice", test, then_branch, else_branch)
        case ast.BoolOp(op, [first, *others]):
            rest = ast.BoolOp(op, others) if len(others) > 1 else others[0]
            return build_node("or" if isinstance(op, ast.Or) else "and", first, rest)
    raise TemplateError(f"not allowed in a template: {ast.unparse(tree)}")


def _rewrite_as_python(part: re.Match) -> str:
    """Rewrite a matched filter, string literal or line break as valid Python.

    Filters become method calls, which have the same precedence. Line breaks are escaped inside strings and replaced
    with spaces elsewhere.
    """
    if part["filter"]:
        return f" .{part['filter']}{'(' if part['arguments'] else '()'}"
    return (
        part["string"].replace("\n", r"\n").replace("\r", r"\r")
        if part["string"]
        else " "
    )


def _parse_expression(source: str, scope: Mapping[str, Any]) -> Node:
    try:
        return _convert_expression(
            ast.parse(
                NON_PYTHON_SYNTAX_PATTERN.sub(_rewrite_as_python, source.strip()),
                mode="eval",
            ).body,
            scope,
        )
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source}") from error


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (keyword, argument) tokens. The keyword is "" for literal text and "{{" for an expression."""
    parts = [*TAG_PATTERN.split(source), None, None]
    for text, expression, statement in zip(parts[::3], parts[1::3], parts[2::3]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed: {text}")
        yield "", text
        if expression is not None:
            yield "{{", expression
        elif statement is not None:
            yield re.fullmatch(r"(\S*)\s*(.*)", statement.strip(), re.DOTALL).groups()


def _count_nodes(node: Node) -> int:
    return 1 + sum(map(_count_nodes, node.children))


def _assign(scope: dict[str, Any], name: str, value: Node) -> None:
    if _count_nodes(value) > MAX_NAMED_NODES:
        raise TemplateError(f"the value of {name} is too involved")
    scope[name] = value


def _parse_set(name: str, source: str, scope: dict[str, Any]) -> None:
    if scope.get(source) is MESSAGES:
        scope[name] = MESSAGES
    else:
        _assign(scope, name, _parse_expression(source, scope))


def _parse_if(
    source: str, tokens: Iterator[tuple[str, str]], scope: dict[str, Any]
) -> Node:
    """Parse an `if` block. Variables set in a branch are bound in `scope` to a choice between the branches' values."""
    test = _parse_expression(source, scope)
    then_scope = dict(scope)
    else_scope = dict(scope)
    then_branch, keyword, argument = _parse_block(
        tokens, then_scope, ("elif", "else", "endif")
    )
    else_branch = Node("sequence")
    if keyword == "elif":
        else_branch = _parse_if(argument, tokens, else_scope)
    elif keyword == "else":
        else_branch = _parse_block(tokens, else_scope, ("endif",))[0]
    for name in then_scope | else_scope:
        bindings = then_scope.get(name), else_scope.get(name)
        if bindings[0] is not bindings[1]:
            values = [
                binding if isinstance(binding, Node) else Node("unset", name)
                for binding in bindings
            ]
            _assign(scope, name, Node("choice", children=(test, *values)))
    return Node("choice", children=(test, then_branch, else_branch))


def _parse_for(
    name: str, source: str, tokens: Iterator[tuple[str, str]], scope: dict[str, Any]
) -> Node:
    if scope.get(source) is not MESSAGES:
        raise TemplateError(f"only the messages can be looped over, not {source}")
    prefixes = [name if field in ("role", "text") else "loop" for field in Turn._fields]
    fields = {
        f"{prefix}.{field}": Node("field", field)
        for prefix, field in zip(prefixes, Turn._fields)
    }
    fields[f"{name}.content"] = fields[f"{name}.text"]
    fields["loop.index0"] = _parse_expression("loop.index - 1", fields)
    return Node("loop", children=_parse_block(tokens, scope | fields, ("endfor",))[:1])


def _parse_block(
    tokens: Iterator[tuple[str, str]],
    scope: dict[str, Any],
    end_keywords: tuple[str, ...] = (),
) -> tuple[Node, str, str]:
    """Parse up to one of `end_keywords` and return the block, that keyword and its argument. May mutate `scope`."""
    nodes = []
    for keyword, argument in tokens:
        if keyword in end_keywords:
            return Node("sequence", children=tuple(nodes)), keyword, argument
        if keyword in ("", "{{"):
            value = (
                _parse_expression(argument, scope)
                if keyword
                else Node("constant", argument)
            )
            nodes.append(Node("emit", children=(value,)))
        elif keyword == "if":
            nodes.append(_parse_if(argument, tokens, scope))
        elif keyword == "generation":
            nodes.append(
                Node(
                    "generation",
                    children=_parse_block(tokens, dict(scope), ("endgeneration",))[:1],
                )
            )
        elif keyword == "set" and (
            assignment := re.fullmatch(r"(\w+)\s*=\s*(.*)", argument, re.DOTALL)
        ):
            _parse_set(*assignment.groups(), scope)
        elif (
            keyword == "for"
            and not end_keywords
            and (loop := re.fullmatch(r"(\w+)\s+in\s+(\w+)", argument))
        ):
            nodes.append(_parse_for(*loop.groups(), tokens, scope))
        else:
            raise TemplateError(f"unexpected tag: {keyword} {argument}")
    if end_keywords:
        raise TemplateError(f"missing tag: {end_keywords[-1]}")
    return Node("sequence", children=tuple(nodes)), "", ""


def parse(source: str, settings: Mapping[str, Any]) -> Node:
    """Parse a template into the syntax tree for rendering one turn.

    Text before the loop is rendered with the first turn, and text after it with the last. `settings` provides the
    constants and additional functions that the template may use.
    """
    context = {**LITERALS, **FUNCTIONS, **settings}
    scope = {
        name: value if callable(value) else Node("constant", value)
        for name, value in context.items()
    }
    nodes = _parse_block(_tokenize(source), scope | {"messages": MESSAGES})[0].children
    loop_indices = [i for i, node in enumerate(nodes) if node.kind == "loop"]
    if len(loop_indices) != 1:
        raise TemplateError("a template has exactly one loop over the messages")
    before, after = (
        Node(
            "choice",
            children=(
                Node("field", field),
                Node("sequence", children=statements),
                Node("sequence"),
            ),
        )
        for field, statements in (
            ("first", nodes[: loop_indices[0]]),
            ("last", nodes[loop_indices[0] + 1 :]),
        )
    )
    return Node("sequence", children=(before, *nodes[loop_indices[0]].children, after))


def _merge_fragments(fragments: Fragments) -> Fragments:
    runs = groupby(
        (fragment for fragment in fragments if fragment[0]), operator.itemgetter(1)
    )
    return [
        ("".join(text for text, _ in run), is_generated) for is_generated, run in runs
    ]


def fold_constants(node: Node) -> Node:
    """Evaluate nodes that do not depend on the turn, eliminate dead branches, and merge adjacent literal text."""
    first = [fold_constants(child) for child in node.children[:1]]
    others = list(node.children[1:])
    branches = {"choice": others, "or": first + others, "and": others + first}.get(
        node.kind
    )
    if branches and first[0].kind == "constant":
        return fold_constants(branches[0] if first[0].value else branches[1])
    children = first + [fold_constants(child) for child in others]
    if node.kind == "choice" and children[1] == children[2] == Node("constant", []):
        return children[1]
    if node.kind == "sequence":
        flattened = [
            part
            for child in children
            for part in (child.children if child.kind == "sequence" else [child])
        ]
        children = []
        for is_constant, run in groupby(
            flattened, lambda part: part.kind == "constant"
        ):
            if not is_constant:
                children += run
            elif fragments := _merge_fragments(
                [fragment for part in run for fragment in part.value]
            ):
                children.append(Node("constant", fragments))
    folded = node._replace(children=tuple(children))
    if node.kind != "field" and all(child.kind == "constant" for child in children):
        return Node("constant", compile_node(folded)(None))
    return folded


def compile_node(node: Node) -> Callable[[Turn | None], Any]:
    """Compile a node into a closure that evaluates it for a turn. Statements evaluate to `Fragments`."""
    value = node.value
    match node.kind, [compile_node(child) for child in node.children]:
        case "constant", _:
            return lambda turn: value
        case "field", _:
            return operator.attrgetter(value)
        case "unset", _:
            raise TemplateError(f"{value} may be read without having been set")
        case "call", arguments:
            return lambda turn: value(*[argument(turn) for argument in arguments])
        case "choice", [test, then_branch, else_branch]:
            return lambda turn: then_branch(turn) if test(turn) else else_branch(turn)
        case "or", [first, rest]:
            return lambda turn: first(turn) or rest(turn)
        case "and", [first, rest]:
            return lambda turn: first(turn) and rest(turn)
        case "emit", [expression]:
            return lambda turn: [(str(expression(turn)), False)]
        case "generation", [body]:
            return lambda turn: [(text, True) for text, _ in body(turn)]
        case _, statements:
            return lambda turn: [
                fragment for statement in statements for fragment in statement(turn)
            ]


def compile_template(source: str, **settings: Any) -> Callable[[Turn], Fragments]:
    """Compile a template into a function that renders one turn. Concatenating the turns gives the full output."""
    return compile_node(fold_constants(parse(source, settings)))
